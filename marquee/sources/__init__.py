"""Reading and writing each layer: feed pages, Bronze NDJSON, Silver and Gold tables."""

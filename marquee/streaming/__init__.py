"""Structured Streaming jobs: Bronze arrivals into Silver, Gold refresh on new
data, the current-catalog upsert and running genre/day means."""

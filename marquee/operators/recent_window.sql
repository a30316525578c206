-- Silver snapshots stamped within 30 days before the newest stamp (no vote filter).
WITH params AS (SELECT max(ingestion_timestamp) AS as_of FROM silver_snapshots)
SELECT s.* FROM silver_snapshots s, params
WHERE s.ingestion_timestamp >= params.as_of - INTERVAL 30 DAY

-- Popularity and rating of every snapshot to two decimals, halves away from zero.
SELECT id, ingestion_timestamp, round(popularity * 100) / 100 + 0.0 AS popularity_2dp,
       round(vote_average * 100) / 100 + 0.0 AS rating_2dp
FROM silver_snapshots

-- Snapshots and rounded mean popularity per genre and day over the whole voted history.
SELECT trim(g, ' ') AS genre, CAST(ingestion_timestamp AS DATE) AS day, count(*) AS snapshots,
       round(avg(popularity) * 100) / 100 + 0.0 AS avg_popularity
FROM silver_snapshots, unnest(string_split(genres, ',')) AS t(g)
WHERE vote_count >= 100 AND ingestion_timestamp IS NOT NULL
GROUP BY 1, 2

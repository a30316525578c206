-- Observations more than three standard deviations from the movie's preceding 30 days.
WITH seen AS (
    SELECT id, ingestion_timestamp, max(popularity) AS popularity FROM silver_snapshots
    WHERE vote_count >= 100 AND ingestion_timestamp IS NOT NULL AND isfinite(popularity)
    GROUP BY 1, 2
)
SELECT s.id, s.ingestion_timestamp, s.popularity, count(*) AS observed, avg(p.popularity) AS usual_popularity,
       stddev_samp(p.popularity) AS spread
FROM seen s JOIN seen p ON p.id IS NOT DISTINCT FROM s.id AND p.ingestion_timestamp < s.ingestion_timestamp
    AND p.ingestion_timestamp >= s.ingestion_timestamp - INTERVAL 30 DAY
GROUP BY 1, 2, 3
HAVING count(*) >= 5 AND abs(s.popularity - avg(p.popularity)) > 3 * stddev_samp(p.popularity)

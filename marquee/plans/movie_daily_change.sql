-- Per recent movie and day: its last snapshot and the change since its previous observed day.
WITH params AS (SELECT max(ingestion_timestamp) AS as_of FROM silver_snapshots),
recent AS (
    SELECT s.* FROM silver_snapshots s, params
    WHERE s.ingestion_timestamp >= params.as_of - INTERVAL 30 DAY AND s.vote_count >= 100
),
daily AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT id, CAST(ingestion_timestamp AS DATE) AS day, popularity, vote_average, vote_count,
               row_number() OVER (PARTITION BY id, CAST(ingestion_timestamp AS DATE)
                                  ORDER BY ingestion_timestamp DESC NULLS LAST, vote_count DESC NULLS LAST, popularity DESC NULLS LAST, vote_average DESC NULLS LAST, genres DESC NULLS LAST, title DESC NULLS LAST) AS rn
        FROM recent
    ) WHERE rn = 1
)
SELECT id, day, popularity, vote_average, vote_count,
       lag(day) OVER (PARTITION BY id ORDER BY day) AS previous_day,
       round((popularity - lag(popularity) OVER (PARTITION BY id ORDER BY day)) * 100) / 100 + 0.0 AS popularity_change
FROM daily

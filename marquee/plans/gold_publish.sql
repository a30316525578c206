-- The ranking table after its second publish: the ranking as of the newest stamp.
WITH params AS (SELECT max(ingestion_timestamp) AS as_of FROM silver_snapshots),
recent AS (
    SELECT s.* FROM silver_snapshots s, params
    WHERE s.ingestion_timestamp >= params.as_of - INTERVAL 30 DAY AND s.vote_count >= 100
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS LAST, vote_count DESC NULLS LAST, popularity DESC NULLS LAST, vote_average DESC NULLS LAST, genres DESC NULLS LAST, title DESC NULLS LAST) AS rn FROM recent
    ) WHERE rn = 1
),
ranking AS (
    SELECT id, title, genres, release_date, original_language, popularity, vote_average, vote_count, ingestion_timestamp,
           round((popularity * 0.4 + vote_average * 10 * 0.4 + (vote_count // 100) * 0.2) * 100) / 100 + 0.0 AS recommendation_score
    FROM latest
)
SELECT * FROM ranking

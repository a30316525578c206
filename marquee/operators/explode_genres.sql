-- One row per genre piece of each newest snapshot.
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
exploded AS (
    SELECT id, trim(g, ' ') AS genre, popularity, vote_average, vote_count
    FROM latest, unnest(string_split(genres, ',')) AS t(g)
)
SELECT * FROM exploded

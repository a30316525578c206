-- Overexposed movies, most popular first.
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
over AS (
    SELECT l.id, l.title, l.genres, l.release_date, l.popularity, l.vote_average, l.vote_count, l.ingestion_timestamp
    FROM latest l, (SELECT avg(popularity) AS ap, avg(vote_average) AS ar FROM latest) m
    WHERE l.popularity > m.ap AND l.vote_average < m.ar
)
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, id ASC) AS INTEGER) AS position, *
FROM over ORDER BY position

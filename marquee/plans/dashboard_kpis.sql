-- Five headline figures over the marts.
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
),
perf AS (
    SELECT genre, count(DISTINCT id) AS movie_count, avg(popularity) AS a, max(popularity) AS mx,
           avg(vote_average) AS r, avg(vote_count) AS v,
           round(avg(popularity) * 100) / 100 + 0.0 AS ea,
           round(avg(vote_average) * 100) / 100 + 0.0 AS er,
           round(avg(vote_count) * 100) / 100 + 0.0 AS ev
    FROM exploded GROUP BY genre
),
mart AS (
    SELECT genre, movie_count, ea AS avg_popularity, round(mx * 100) / 100 + 0.0 AS max_popularity,
           er AS avg_rating, ev AS avg_votes,
           round((a * 0.4 + r * 10 * 0.4 + v / 100 * 0.2) * 100) / 100 + 0.0 AS performance_score
    FROM perf
),
over AS (
    SELECT l.id, l.title, l.genres, l.release_date, l.popularity, l.vote_average, l.vote_count, l.ingestion_timestamp
    FROM latest l, (SELECT avg(popularity) AS ap, avg(vote_average) AS ar FROM latest) m
    WHERE l.popularity > m.ap AND l.vote_average < m.ar
)
SELECT (SELECT count(*) FROM latest) AS total_movies,
       (SELECT avg(vote_average) FROM latest) AS avg_rating,
       (SELECT avg(popularity) FROM latest) AS avg_popularity,
       (SELECT count(*) FROM mart) AS total_genres,
       (SELECT count(*) FROM over) AS total_overexposed

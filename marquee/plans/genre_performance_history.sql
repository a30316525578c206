-- The genre mart as of the end of every day with snapshots.
WITH days AS (SELECT DISTINCT ingestion_date AS d FROM silver_snapshots WHERE ingestion_date IS NOT NULL),
windowed AS (
    SELECT days.d AS as_of_date, s.* FROM days JOIN silver_snapshots s
      ON s.ingestion_timestamp >= CAST(days.d + INTERVAL 1 DAY AS TIMESTAMP) - INTERVAL 30 DAY
     AND s.ingestion_timestamp < CAST(days.d + INTERVAL 1 DAY AS TIMESTAMP)
    WHERE s.vote_count >= 100
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY as_of_date, id ORDER BY ingestion_timestamp DESC NULLS LAST, vote_count DESC NULLS LAST, popularity DESC NULLS LAST, vote_average DESC NULLS LAST, genres DESC NULLS LAST, title DESC NULLS LAST) AS rn FROM windowed
    ) WHERE rn = 1
),
exploded AS (
    SELECT as_of_date, id, trim(g, ' ') AS genre, popularity, vote_average, vote_count
    FROM latest, unnest(string_split(genres, ',')) AS t(g)
)
SELECT as_of_date, genre, count(DISTINCT id) AS movie_count,
       round(avg(popularity) * 100) / 100 + 0.0 AS avg_popularity,
       round((avg(popularity) * 0.4 + avg(vote_average) * 10 * 0.4 + avg(vote_count) / 100 * 0.2) * 100) / 100 + 0.0 AS performance_score
FROM exploded GROUP BY 1, 2

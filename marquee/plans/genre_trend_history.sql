-- The genre trend mart as of the end of every day with snapshots.
WITH days AS (SELECT DISTINCT ingestion_date AS d FROM silver_snapshots WHERE ingestion_date IS NOT NULL),
windowed AS (
    SELECT days.d AS as_of_date, s.* FROM days JOIN silver_snapshots s
      ON s.ingestion_timestamp >= CAST(days.d + INTERVAL 1 DAY AS TIMESTAMP) - INTERVAL 30 DAY
     AND s.ingestion_timestamp < CAST(days.d + INTERVAL 1 DAY AS TIMESTAMP)
    WHERE s.vote_count >= 100
),
daily AS (
    SELECT as_of_date, trim(g, ' ') AS genre, CAST(ingestion_timestamp AS DATE) AS day,
           round(avg(popularity) * 100) / 100 + 0.0 AS mean
    FROM windowed, unnest(string_split(genres, ',')) AS t(g)
    GROUP BY 1, 2, 3
),
ends AS (
    SELECT as_of_date, genre, arg_min_null(mean, day) AS first_popularity, arg_max_null(mean, day) AS last_popularity,
           count(*) AS days_observed
    FROM daily GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT as_of_date, genre, first_popularity, last_popularity,
       round((last_popularity - first_popularity) * 100) / 100 + 0.0 AS popularity_change, days_observed
FROM ends

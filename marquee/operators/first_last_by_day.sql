-- Daily means on each genre's first and last day, for genres seen on two or more days.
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
daily AS (
    SELECT trim(g, ' ') AS genre, CAST(ingestion_timestamp AS DATE) AS ingestion_date,
           round(avg(popularity) * 100) / 100 + 0.0 AS avg_popularity
    FROM recent, unnest(string_split(genres, ',')) AS t(g)
    GROUP BY 1, 2
)
SELECT genre, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
       arg_min_null(avg_popularity, ingestion_date) AS first_popularity,
       arg_max_null(avg_popularity, ingestion_date) AS last_popularity,
       count(*) AS days_observed
FROM daily GROUP BY genre HAVING count(*) >= 2

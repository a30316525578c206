-- Per Silver partition: rows, exact copies, missing values and lateness.
WITH groups AS (
    SELECT year, month, day, popularity, vote_average, ingestion_timestamp, release_date, ingestion_date, count(*) AS n
    FROM silver_snapshots
    GROUP BY year, month, day, id, title, original_title, release_date, original_language, popularity, vote_average,
             vote_count, adult, overview, source_page, ingestion_timestamp, genres, ingestion_date, audience_score
)
SELECT year, month, day, CAST(sum(n) AS BIGINT) AS row_count, CAST(sum(n - 1) AS BIGINT) AS copies,
       CAST(sum(CASE WHEN popularity IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_popularity,
       CAST(sum(CASE WHEN vote_average IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_rating,
       CAST(sum(CASE WHEN ingestion_timestamp IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_stamp,
       CAST(sum(CASE WHEN release_date IS NULL THEN n ELSE 0 END) AS BIGINT) AS unparsed_release_date,
       CAST(max(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) - ingestion_date) AS INTEGER) AS max_days_late
FROM groups GROUP BY year, month, day

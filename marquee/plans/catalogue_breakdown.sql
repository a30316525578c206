-- Movies and means by genre, language and release year, with all subtotals.
WITH recent AS (
    SELECT id, ingestion_timestamp, CASE WHEN NOT isnan(popularity) THEN popularity END AS popularity,
           CASE WHEN NOT isnan(vote_average) THEN vote_average END AS vote_average, release_date, original_language, genres
    FROM silver_snapshots
    WHERE vote_count >= 100 AND ingestion_timestamp >= (SELECT max(ingestion_timestamp) FROM silver_snapshots) - INTERVAL 30 DAY
), newest AS (
    SELECT * FROM recent
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS LAST, popularity DESC NULLS LAST, vote_average DESC NULLS LAST,
                               release_date DESC NULLS LAST, original_language DESC NULLS LAST, genres DESC NULLS LAST) = 1
), movies AS (
    SELECT id, popularity, vote_average, original_language, year(release_date)::INT AS release_year,
           list_distinct(list_transform(string_split(genres, ','), lambda x: trim(x))) AS names
    FROM newest
), named AS (
    SELECT * EXCLUDE (names), unnest(names) AS genre FROM movies
), by_genre AS (
    SELECT true AS by_genre, grouping(original_language) = 0 AS by_language, grouping(release_year) = 0 AS by_year, genre, original_language, release_year,
           count(DISTINCT id) AS movies, avg(popularity) AS avg_popularity, avg(vote_average) AS avg_rating
    FROM named GROUP BY GROUPING SETS ((genre), (genre, original_language), (genre, release_year), (genre, original_language, release_year))
), others AS (
    SELECT false, grouping(original_language) = 0, grouping(release_year) = 0, NULL, original_language, release_year,
           count(DISTINCT id), avg(popularity), avg(vote_average)
    FROM movies GROUP BY GROUPING SETS ((), (original_language), (release_year), (original_language, release_year))
)
SELECT * FROM by_genre UNION ALL SELECT * FROM others

-- Each movie's ten best others: every pair of movies compared.
WITH scored AS (
    SELECT id, ingestion_timestamp, genres,
           CASE WHEN isnan(s) THEN NULL ELSE s END AS score
    FROM (SELECT *, popularity * 0.4 + vote_average * 10 * 0.4 + (vote_count // 100) * 0.2 AS s
          FROM silver_snapshots WHERE vote_count >= 100)
),
latest AS (
    SELECT id, score, list_distinct(list_filter(list_transform(string_split(genres, ','), lambda g: trim(g, ' ')),
                                                lambda g: g NOT IN ('', 'Unknown'))) AS names
    FROM scored
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS LAST, score DESC NULLS LAST, genres) = 1
),
pairs AS (
    SELECT a.id, b.id AS similar_id, b.score, len(list_intersect(a.names, b.names)) AS shared, len(a.names) + len(b.names) AS both_sizes
    FROM latest a JOIN latest b ON a.id <> b.id
),
ranked AS (
    SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY shared / (both_sizes - shared) DESC, score DESC NULLS LAST, similar_id) AS INTEGER) AS rank,
           similar_id, shared / (both_sizes - shared) AS similarity, score
    FROM pairs WHERE shared > 0
)
SELECT * FROM ranked WHERE rank <= 10

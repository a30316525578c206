-- Bronze rows that do not reach Silver, with the first rule each broke.
WITH flagged AS (
    SELECT batch_id, position, id,
           CASE WHEN vote_count IS NULL OR vote_count < 100 THEN 'low_votes'
                WHEN id IS NULL THEN 'missing_id'
                WHEN title IS NULL THEN 'missing_title' END AS gate
    FROM bronze_movies
),
firsts AS (SELECT batch_id, id, min(position) AS first_pos FROM flagged WHERE gate IS NULL GROUP BY 1, 2)
SELECT f.batch_id, f.position, f.id, coalesce(f.gate, 'duplicate') AS reason
FROM flagged f LEFT JOIN firsts k ON f.batch_id = k.batch_id AND f.id = k.id
WHERE f.gate IS NOT NULL OR f.position <> k.first_pos

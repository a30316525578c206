-- Per Bronze batch: records, kept rows and rejects by the first rule broken.
WITH flagged AS (
    SELECT batch_id, position, id,
           CASE WHEN vote_count IS NULL OR vote_count < 100 THEN 'low_votes'
                WHEN id IS NULL THEN 'missing_id'
                WHEN title IS NULL THEN 'missing_title' END AS gate
    FROM bronze_movies
),
firsts AS (SELECT batch_id, id, min(position) AS first_pos FROM flagged WHERE gate IS NULL GROUP BY 1, 2),
reasons AS (
    SELECT f.batch_id, CASE WHEN f.gate IS NOT NULL THEN f.gate WHEN f.position <> k.first_pos THEN 'duplicate' END AS reason
    FROM flagged f LEFT JOIN firsts k ON f.batch_id = k.batch_id AND f.id = k.id
)
SELECT batch_id, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason = 'low_votes') AS low_votes,
       count(*) FILTER (WHERE reason = 'missing_id') AS missing_id,
       count(*) FILTER (WHERE reason = 'missing_title') AS missing_title,
       count(*) FILTER (WHERE reason = 'duplicate') AS duplicate
FROM reasons GROUP BY batch_id

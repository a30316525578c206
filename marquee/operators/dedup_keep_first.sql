-- First passing row per movie within each batch.
SELECT batch_id, id, position, vote_count, popularity FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, id ORDER BY position) AS rn
    FROM bronze_movies WHERE vote_count >= 100 AND id IS NOT NULL AND title IS NOT NULL
) WHERE rn = 1

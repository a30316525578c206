-- Pages, records and kept records per Bronze batch.
SELECT batch_id, count(DISTINCT source_page) AS pages, count(*) AS records,
       count(DISTINCT CASE WHEN vote_count >= 100 AND id IS NOT NULL AND title IS NOT NULL THEN id END) AS kept
FROM bronze_movies GROUP BY batch_id

-- Pages, failed pages and records per fetch run.
SELECT run_id, count(*) AS pages, count(*) FILTER (WHERE status <> 200) AS error_pages,
       CAST(coalesce(sum(CASE WHEN status = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
                     THEN json_array_length(body, '$.results') ELSE 0 END), 0) AS BIGINT) AS records,
       CASE WHEN count(*) FILTER (WHERE status <> 200) = 0 THEN 'ok' ELSE 'failed' END AS status,
       min(fetched_at) AS started_at
FROM feed_pages GROUP BY run_id

-- Pages of runs whose pages all answered 200.
SELECT run_id, page AS source_page, body FROM feed_pages
WHERE run_id NOT IN (SELECT run_id FROM feed_pages WHERE status <> 200)

-- Release-date text in the accepted spellings to a timestamp; anything else null.
WITH trimmed AS (SELECT batch_id, position, regexp_replace(release_date, '^\s+|\s+$', '', 'g') AS r FROM bronze_movies)
SELECT batch_id, position, CASE
        WHEN regexp_full_match(r, '\d{4}-\d{2}-\d{2}') THEN try_strptime(r, '%Y-%m-%d')
        WHEN regexp_full_match(r, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(r, '%Y-%m-%dT%H:%M:%S')
        WHEN regexp_full_match(r, '\d{4}') AND r <> '0000' THEN try_strptime(r || '-01-01', '%Y-%m-%d')
        WHEN regexp_full_match(r, '\d{4}-\d{2}') THEN try_strptime(r || '-01', '%Y-%m-%d')
        WHEN regexp_full_match(r, '\d{4}/\d{2}/\d{2}') THEN try_strptime(r, '%Y/%m/%d')
        WHEN regexp_full_match(r, '\d{2}/\d{2}/\d{4}') THEN try_strptime(r, '%m/%d/%Y')
        WHEN regexp_full_match(r, '[A-Za-z]{3} \d{1,2}, \d{4}') THEN try_strptime(r, '%b %d, %Y')
        WHEN regexp_full_match(r, '\d{8}') THEN try_strptime(r, '%Y%m%d')
    END AS release_date FROM trimmed

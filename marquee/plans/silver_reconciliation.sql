-- Movies per run stamp that Bronze should have yielded and that Silver holds.
WITH typed AS (
    SELECT b.*,
        CASE WHEN genre_ids IS NULL THEN 'Unknown' ELSE array_to_string(list_transform(genre_ids,
            lambda g: coalesce(list_extract(list_filter(names.d, lambda e: e.k = g), 1).v, 'Unknown')), ', ') END AS genres,
        regexp_replace(release_date, '^\s+|\s+$', '', 'g') AS r
    FROM bronze_movies b, (SELECT list(struct_pack(k := genre_id, v := name)) AS d FROM genre_names) names
),
stamps AS (
    SELECT *, regexp_extract(ingestion_timestamp,
        '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$',
        ['d', 't', 'f', 'z']) AS p,
        regexp_full_match(ingestion_timestamp, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') AS ok
    FROM bronze_movies
),
parsed AS (
    SELECT *, CASE WHEN ok THEN
        try_strptime(p.d || ' ' || p.t || '.' || rpad(coalesce(nullif(substr(p.f, 2), ''), '0'), 6, '0'), '%Y-%m-%d %H:%M:%S.%f')
        - to_minutes(CASE WHEN p.z IN ('', 'Z') THEN 0
                          ELSE (CASE WHEN p.z LIKE '-%' THEN -1 ELSE 1 END)
                               * (CAST(substr(p.z, 2, 2) AS INTEGER) * 60 + CAST(substr(p.z, 5, 2) AS INTEGER)) END)
        END AS stamp
    FROM stamps
),
kept AS (
    SELECT * FROM (
        SELECT t.*, row_number() OVER (PARTITION BY t.batch_id, t.id ORDER BY t.position) AS rn
        FROM typed t WHERE t.vote_count >= 100 AND t.id IS NOT NULL AND t.title IS NOT NULL
    ) WHERE rn = 1
),
silver AS (
    SELECT k.id, k.title, k.original_title, (SELECT CASE
        WHEN regexp_full_match(r, '\d{4}-\d{2}-\d{2}') THEN try_strptime(r, '%Y-%m-%d')
        WHEN regexp_full_match(r, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(r, '%Y-%m-%dT%H:%M:%S')
        WHEN regexp_full_match(r, '\d{4}') AND r <> '0000' THEN try_strptime(r || '-01-01', '%Y-%m-%d')
        WHEN regexp_full_match(r, '\d{4}-\d{2}') THEN try_strptime(r || '-01', '%Y-%m-%d')
        WHEN regexp_full_match(r, '\d{4}/\d{2}/\d{2}') THEN try_strptime(r, '%Y/%m/%d')
        WHEN regexp_full_match(r, '\d{2}/\d{2}/\d{4}') THEN try_strptime(r, '%m/%d/%Y')
        WHEN regexp_full_match(r, '[A-Za-z]{3} \d{1,2}, \d{4}') THEN try_strptime(r, '%b %d, %Y')
        WHEN regexp_full_match(r, '\d{8}') THEN try_strptime(r, '%Y%m%d')
    END) AS release_date, k.original_language, k.popularity, k.vote_average,
           k.vote_count, k.adult, k.overview, k.source_page, p.stamp AS ingestion_timestamp, k.genres,
           CAST(p.stamp AS DATE) AS ingestion_date,
           CASE WHEN k.vote_average IS NULL OR isnan(k.vote_average) THEN 0 ELSE CAST(trunc(k.vote_average * 10) AS BIGINT) END AS audience_score,
           strftime(p.stamp, '%Y') AS year, strftime(p.stamp, '%m') AS month, strftime(p.stamp, '%d') AS day
    FROM kept k JOIN parsed p ON k.batch_id = p.batch_id AND k.position = p.position
),
expected AS (SELECT DISTINCT id, title, original_title, release_date, original_language, popularity, vote_average, vote_count, adult, overview, source_page, ingestion_timestamp, genres, ingestion_date, audience_score FROM silver),
loaded AS (SELECT DISTINCT id, title, original_title, release_date, original_language, popularity, vote_average, vote_count, adult, overview, source_page, ingestion_timestamp, genres, ingestion_date, audience_score FROM silver_snapshots),
matching AS (SELECT DISTINCT id, ingestion_timestamp FROM (SELECT * FROM expected INTERSECT SELECT * FROM loaded)),
movies AS (
    SELECT coalesce(e.id, l.id) AS id, coalesce(e.ingestion_timestamp, l.ingestion_timestamp) AS stamp, e.id IS NOT NULL AS e, l.id IS NOT NULL AS l
    FROM (SELECT DISTINCT id, ingestion_timestamp FROM expected) e
    FULL JOIN (SELECT DISTINCT id, ingestion_timestamp FROM loaded) l
    ON e.id = l.id AND coalesce(e.ingestion_timestamp, TIMESTAMP '0001-01-01') = coalesce(l.ingestion_timestamp, TIMESTAMP '0001-01-01')
)
SELECT stamp AS ingestion_timestamp, count(*) FILTER (e) AS expected_movies, count(*) FILTER (l) AS loaded_movies,
       count(*) FILTER (e AND NOT l) AS missing, count(*) FILTER (l AND NOT e) AS unexpected,
       count(*) FILTER (e AND l AND NOT EXISTS (SELECT 1 FROM matching m WHERE m.id = movies.id AND m.ingestion_timestamp IS NOT DISTINCT FROM stamp)) AS altered
FROM movies GROUP BY stamp

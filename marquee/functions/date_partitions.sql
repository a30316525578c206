-- Zero-padded year, month and day of each row's UTC ingestion date.
WITH stamps AS (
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
)
SELECT batch_id, position, strftime(stamp, '%Y') AS year, strftime(stamp, '%m') AS month, strftime(stamp, '%d') AS day
FROM parsed

-- All due times are listed, those with a file taken away, and neighbours joined to outages.
WITH files AS (
    SELECT nullif(regexp_extract(url_decode(replace(object_key, '+', ' ')), '(^|/)(feed=[^/]*)/', 2), '') AS folder, event_time
    FROM bronze_arrivals
    WHERE url_decode(replace(object_key, '+', ' ')) LIKE 'bronze/popular/%' AND url_decode(replace(object_key, '+', ' ')) LIKE '%.json'
), days AS (
    SELECT unnest(generate_series((SELECT min(event_time)::DATE FROM files) - 8, (SELECT max(event_time)::DATE FROM files) + 8, INTERVAL 1 DAY)) AS day
), due AS (
    SELECT ((day + INTERVAL 8 HOUR) AT TIME ZONE 'America/Mexico_City') AT TIME ZONE 'UTC' AS due_at FROM days WHERE isodow(day) IN (1, 5)
), spans AS (
    SELECT due_at, lead(due_at) OVER (ORDER BY due_at) AS next_due, row_number() OVER (ORDER BY due_at) AS n FROM due
), feeds AS (
    SELECT folder, min(event_time) AS since FROM files GROUP BY folder
), missed AS (
    SELECT folder, due_at, n, n - row_number() OVER (PARTITION BY folder ORDER BY n) AS series
    FROM feeds, spans
    WHERE due_at >= since AND next_due <= (SELECT max(event_time) FROM files)
      AND NOT EXISTS (SELECT 1 FROM files f WHERE f.folder IS NOT DISTINCT FROM feeds.folder AND f.event_time >= due_at AND f.event_time < next_due)
), outages AS (
    SELECT folder, min(due_at) AS first_missed, max(due_at) AS last_missed, count(*) AS missed FROM missed GROUP BY folder, series
)
SELECT substr(folder, 6) AS feed, first_missed, last_missed, missed,
       (SELECT min(event_time) FROM files f WHERE f.folder IS NOT DISTINCT FROM o.folder AND f.event_time > last_missed) AS resumed_at
FROM outages o

-- Distinct accepted Bronze files named by the notifications.
WITH decoded AS (SELECT *, url_decode(replace(object_key, '+', ' ')) AS k FROM bronze_arrivals)
SELECT bucket, k AS object_key, min(event_time) AS first_event_time, count(*) AS deliveries, max(object_size) AS object_size
FROM decoded WHERE starts_with(k, 'bronze/popular/') AND ends_with(k, '.json')
GROUP BY bucket, k

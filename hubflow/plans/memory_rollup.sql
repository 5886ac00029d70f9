-- Mean, peak and last memory per pod and UTC hour.
WITH d AS (
    SELECT DISTINCT * FROM metric_samples WHERE metric = 'container_memory_working_set_bytes'
), v AS (SELECT * FROM d WHERE value IS NOT NULL AND NOT isnan(value))
SELECT pod, service_name, date_trunc('hour', ts) AS window_start, count(*) AS samples,
       avg(value) AS mean_bytes, max(value) AS peak_bytes, arg_max(value, (ts, value)) AS last_bytes
FROM v GROUP BY pod, service_name, date_trunc('hour', ts)

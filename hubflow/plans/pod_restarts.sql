-- Restarts per pod and UTC day: drops of the CPU usage counter.
WITH d AS (
    SELECT DISTINCT * FROM metric_samples WHERE metric = 'container_cpu_usage_seconds_total'
), c AS (
    SELECT metric, pod, service_name, namespace, status_code, le, ts, max(value) AS value
    FROM d WHERE value IS NOT NULL AND NOT isnan(value)
    GROUP BY metric, pod, service_name, namespace, status_code, le, ts
), p AS (
    SELECT *, lag(value) OVER w AS pv FROM c
    WINDOW w AS (PARTITION BY metric, pod, service_name, namespace, status_code, le ORDER BY ts)
)
SELECT pod, service_name, CAST(ts AS DATE) AS day, count(*) AS samples,
       count(*) FILTER (WHERE value < pv) AS restarts
FROM p GROUP BY pod, service_name, CAST(ts AS DATE)

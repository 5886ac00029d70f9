-- CPU usage rate over the latest CPU limit at or before each sample.
WITH d AS (
    SELECT DISTINCT * FROM metric_samples WHERE metric = 'container_cpu_usage_seconds_total'
), c AS (
    SELECT metric, pod, service_name, namespace, status_code, le, ts, max(value) AS value
    FROM d WHERE value IS NOT NULL AND NOT isnan(value)
    GROUP BY metric, pod, service_name, namespace, status_code, le, ts
), p AS (
    SELECT *, lag(value) OVER w AS pv, lag(ts) OVER w AS pts FROM c
    WINDOW w AS (PARTITION BY metric, pod, service_name, namespace, status_code, le ORDER BY ts)
), r AS (
    SELECT pod, service_name, ts,
           (CASE WHEN value >= pv THEN value - pv ELSE value END) / ((epoch_us(ts) - epoch_us(pts)) / 1e6) AS cpu_rate
    FROM p WHERE pv IS NOT NULL
), l AS (
    SELECT pod, ts, max(value) AS limit_cores
    FROM (SELECT DISTINCT * FROM metric_samples WHERE metric = 'kube_pod_container_resource_limits_cpu') x
    WHERE value IS NOT NULL AND NOT isnan(value)
    GROUP BY pod, ts
), j AS (
    SELECT r.*, (SELECT limit_cores FROM l WHERE l.pod = r.pod AND l.ts <= r.ts ORDER BY l.ts DESC LIMIT 1) AS limit_cores
    FROM r
)
SELECT pod, service_name, ts, cpu_rate, limit_cores,
       CASE WHEN limit_cores <> 0 THEN cpu_rate / limit_cores END AS utilization
FROM j

-- Increases and per-second rates of counter series; a drop is a restart.
WITH d AS (
    SELECT DISTINCT * FROM metric_samples
    WHERE suffix(metric, '_total') OR suffix(metric, '_bucket')
), c AS (
    SELECT metric, pod, service_name, namespace, status_code, le, ts, max(value) AS value
    FROM d WHERE value IS NOT NULL AND NOT isnan(value)
    GROUP BY metric, pod, service_name, namespace, status_code, le, ts
), p AS (
    SELECT *, lag(value) OVER w AS pv, lag(ts) OVER w AS pts FROM c
    WINDOW w AS (PARTITION BY metric, pod, service_name, namespace, status_code, le ORDER BY ts)
), i AS (
    SELECT *, CASE WHEN pv IS NULL THEN NULL WHEN value >= pv THEN value - pv ELSE value END AS increase FROM p
)
SELECT metric, pod, status_code, le, ts, value, increase,
       increase / ((epoch_us(ts) - epoch_us(pts)) / 1e6) AS rate_per_s
FROM i

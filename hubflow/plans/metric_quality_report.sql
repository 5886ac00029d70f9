-- Repeats, NULL and NaN values, series and conflicting samples per metric.
WITH d AS (SELECT DISTINCT * FROM metric_samples),
r AS (SELECT metric, count(*) AS rows FROM metric_samples GROUP BY metric),
q AS (SELECT metric, count(*) AS nd, count(*) FILTER (WHERE value IS NULL) AS null_values,
             count(*) FILTER (WHERE isnan(value)) AS nan_values FROM d GROUP BY metric),
s AS (SELECT metric, count(*) AS series FROM (SELECT DISTINCT metric, pod, service_name, namespace, status_code, le FROM d) x GROUP BY metric),
k AS (SELECT metric, count(*) AS conflicting FROM (
        SELECT metric FROM d GROUP BY metric, pod, service_name, namespace, status_code, le, ts
        HAVING count(DISTINCT value) > 1) y GROUP BY metric)
SELECT r.metric, r.rows, r.rows - q.nd AS exact_repeats, q.null_values, q.nan_values, s.series,
       coalesce(k.conflicting, 0) AS conflicting
FROM r JOIN q USING (metric) JOIN s USING (metric) LEFT JOIN k USING (metric)

-- Requests per service and UTC hour from request counter increases.
WITH d AS (
    SELECT DISTINCT * FROM metric_samples WHERE metric = 'http_server_requests_total'
), c AS (
    SELECT metric, pod, service_name, namespace, status_code, le, ts, max(value) AS value
    FROM d WHERE value IS NOT NULL AND NOT isnan(value)
    GROUP BY metric, pod, service_name, namespace, status_code, le, ts
), p AS (
    SELECT *, lag(value) OVER w AS pv FROM c
    WINDOW w AS (PARTITION BY metric, pod, service_name, namespace, status_code, le ORDER BY ts)
), i AS (
    SELECT service_name, status_code, date_trunc('hour', ts) AS window_start,
           CASE WHEN value >= pv THEN value - pv ELSE value END AS increase
    FROM p WHERE pv IS NOT NULL
), s AS (
    SELECT service_name, window_start, sum(increase) AS requests,
           sum(CASE WHEN starts_with(status_code, '4') THEN increase ELSE 0 END) AS requests_4xx,
           sum(CASE WHEN starts_with(status_code, '5') THEN increase ELSE 0 END) AS requests_5xx
    FROM i GROUP BY service_name, window_start
)
SELECT *, CASE WHEN requests <> 0 THEN requests_5xx / requests END AS error_share FROM s

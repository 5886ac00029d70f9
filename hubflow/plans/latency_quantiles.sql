-- Latency quantiles per service and UTC hour by linear interpolation in cumulative buckets.
WITH d AS (
    SELECT DISTINCT * FROM metric_samples WHERE metric = 'http_server_request_duration_seconds_bucket'
), c AS (
    SELECT metric, pod, service_name, namespace, status_code, le, ts, max(value) AS value
    FROM d WHERE value IS NOT NULL AND NOT isnan(value)
    GROUP BY metric, pod, service_name, namespace, status_code, le, ts
), p AS (
    SELECT *, lag(value) OVER w AS pv FROM c
    WINDOW w AS (PARTITION BY metric, pod, service_name, namespace, status_code, le ORDER BY ts)
), b AS (
    SELECT service_name, date_trunc('hour', ts) AS window_start,
           CASE WHEN le = '+Inf' THEN 'inf'::DOUBLE ELSE TRY_CAST(le AS DOUBLE) END AS bound,
           sum(CASE WHEN value >= pv THEN value - pv ELSE value END) AS cnt
    FROM p WHERE pv IS NOT NULL GROUP BY ALL
), o AS (
    SELECT *, coalesce(lag(bound) OVER w, 0) AS lower, coalesce(lag(cnt) OVER w, 0) AS below,
           max(CASE WHEN bound = 'inf'::DOUBLE THEN cnt END) OVER g AS total,
           max(CASE WHEN bound <> 'inf'::DOUBLE THEN bound END) OVER g AS fmax
    FROM b WHERE bound IS NOT NULL
    WINDOW w AS (PARTITION BY service_name, window_start ORDER BY bound),
           g AS (PARTITION BY service_name, window_start)
), q AS (
    SELECT o.*, qq.q FROM o, (VALUES (0.5), (0.9), (0.99)) qq(q)
), f AS (
    SELECT service_name, window_start, q, min(bound) FILTER (WHERE cnt >= q * total) AS cb FROM q GROUP BY ALL
)
SELECT f.service_name, f.window_start, f.q AS quantile,
       CASE WHEN o.total IS NULL OR o.total = 0 OR o.bound IS NULL THEN NULL
            WHEN o.bound = 'inf'::DOUBLE THEN o.fmax
            ELSE o.lower + (o.bound - o.lower) * (f.q * o.total - o.below) / (o.cnt - o.below) END AS value_seconds
FROM f LEFT JOIN o ON o.service_name = f.service_name AND o.window_start = f.window_start AND o.bound = f.cb

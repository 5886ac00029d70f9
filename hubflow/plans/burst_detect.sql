-- Mean concurrency per service over [e - 60 s, e) and [e - 6 s, e) for window ends e every 6 s.
WITH v AS (
    SELECT * FROM (SELECT DISTINCT * FROM metric_samples WHERE metric = 'serving_concurrent_requests') d
    WHERE value IS NOT NULL AND NOT isnan(value)
), e AS (
    SELECT v.*, make_timestamptz(((epoch_us(ts) // 6000000) * 6 + 6 + 6 * k) * 1000000) AS window_end
    FROM v, range(10) t(k)
)
SELECT service_name, window_end, count(*) AS samples, avg(value) AS stable_mean,
       avg(value) FILTER (WHERE ts >= window_end - INTERVAL 6 SECOND) AS panic_mean,
       coalesce(avg(value) FILTER (WHERE ts >= window_end - INTERVAL 6 SECOND) >= 140, false) AS burst
FROM e GROUP BY service_name, window_end

-- Balance from 100 after every priced event per user in order of (ts, event_id).
WITH u AS (
    SELECT * FROM usage_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), p AS (
    SELECT u.*, CAST(u.quantity AS DECIMAL(20,3)) AS q, s.price_per_hour AS price,
           coalesce(u.unit = 'minute' AND s.price_per_hour IS NOT NULL, false) AS priced
    FROM u LEFT JOIN resource_specs s USING (resource_id)
    WHERE u.quantity IS NOT NULL
), c AS (
    SELECT *, CASE WHEN priced THEN CAST(q * 1000 AS HUGEINT) * CAST(price * 10000 AS HUGEINT) END AS units7
    FROM p
), e AS (
    SELECT user_id, event_id, ts, sign(units7) * ((2 * abs(units7) + 60000) // 120000) AS cu FROM c WHERE priced
)
SELECT user_id, event_id, ts, CAST(CAST(cu AS DECIMAL(38,0)) / 10000 AS DECIMAL(20,4)) AS charge,
       CAST(100 - CAST(sum(cu) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,0)) / 10000 AS DECIMAL(22,4)) AS balance,
       100 * 10000 - sum(cu) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) < 0 AS overdrawn
FROM e

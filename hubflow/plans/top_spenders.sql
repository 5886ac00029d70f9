-- The twenty users with the highest total of daily charges.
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
), d AS (
    SELECT user_id, CAST(ts AS DATE) AS day, sign(sum(units7)) * ((2 * abs(sum(units7)) + 60000) // 120000) AS cu, count(*) FILTER (WHERE priced) AS n
    FROM c GROUP BY 1, 2 HAVING count(*) FILTER (WHERE priced) > 0
), t AS (
    SELECT user_id, sum(cu) AS cu, sum(n) AS priced_events FROM d GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY cu DESC, user_id) AS INTEGER) AS rank, user_id,
       CAST(CAST(cu AS DECIMAL(38,0)) / 10000 AS DECIMAL(20,4)) AS charge, priced_events
FROM t ORDER BY rank LIMIT 20

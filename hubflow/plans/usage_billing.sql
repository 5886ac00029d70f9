-- Events, priced minutes and exact charges per user and UTC day.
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
)
SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS events, count(*) FILTER (WHERE priced) AS priced_events,
       CAST(sum(q) FILTER (WHERE priced) AS DECIMAL(20,3)) AS minutes,
       CAST(CAST(sign(sum(units7)) * ((2 * abs(sum(units7)) + 60000) // 120000) AS DECIMAL(38,0)) / 10000 AS DECIMAL(20,4)) AS charge,
       count(*) FILTER (WHERE NOT priced) AS unpriced_events
FROM c GROUP BY 1, 2

-- November's priced usage per user and resource: billed if it came before December, else an adjustment.
WITH u AS (
    SELECT * FROM usage_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), p AS (
    SELECT u.user_id, u.resource_id, s.name, u.quantity::DECIMAL(20,3) AS q, s.price_per_hour AS price,
           u.received_at < TIMESTAMPTZ '2026-12-01 00:00:00+00' AS in_time
    FROM u JOIN resource_specs s USING (resource_id)
    WHERE u.quantity IS NOT NULL AND u.unit = 'minute' AND s.price_per_hour IS NOT NULL
      AND u.ts >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND u.ts < TIMESTAMPTZ '2026-12-01 00:00:00+00'
)
SELECT user_id, resource_id, any_value(name) AS resource_name,
       coalesce(sum(q) FILTER (WHERE in_time), 0)::DECIMAL(20,3) AS minutes,
       round(coalesce(sum(q::DECIMAL(18,3) * price) FILTER (WHERE in_time), 0)::DECIMAL(30,7) / 60, 4)::DECIMAL(20,4) AS billed,
       round(coalesce(sum(q::DECIMAL(18,3) * price) FILTER (WHERE NOT in_time), 0)::DECIMAL(30,7) / 60, 4)::DECIMAL(20,4) AS adjustment
FROM p GROUP BY user_id, resource_id

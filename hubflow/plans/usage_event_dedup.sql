-- Each usage event once: the delivery with the smallest received_at.
WITH u AS (
    SELECT * FROM usage_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT event_id, user_id, kind, resource_id, instance_name, quantity, unit, ts, received_at FROM u

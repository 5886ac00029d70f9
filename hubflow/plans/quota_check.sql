-- Distinct instances per user and kind against a cap of five.
WITH u AS (
    SELECT * FROM usage_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT user_id, kind, count(DISTINCT instance_name) AS instances, 5 AS cap, count(DISTINCT instance_name) > 5 AS over_quota
FROM u GROUP BY 1, 2

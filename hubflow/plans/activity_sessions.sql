-- Active periods per user separated by more than 60 idle minutes.
WITH m AS (
    SELECT * FROM model_requests QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), g AS (
    SELECT user_id, ts, conv_id,
           CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                  OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS start
    FROM m WHERE ts IS NOT NULL
), n AS (
    SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT user_id, min(ts)::TIMESTAMP AS session_start, max(ts)::TIMESTAMP AS session_end, count(*) AS messages,
       count(DISTINCT conv_id) AS conversations
FROM n GROUP BY user_id, sid

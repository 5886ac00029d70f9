-- Conversations, messages, tokens, failures and median assistant latency per model and UTC day.
WITH m AS (
    SELECT * FROM model_requests QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), t AS (
    SELECT *, CAST(ts AS DATE) AS day,
           CASE WHEN role = 'assistant' THEN TRY_CAST(regexp_replace(latency, 's$', '') AS DOUBLE) END AS lat
    FROM m
), r AS (
    SELECT model_name, day, lat, count(*) OVER (PARTITION BY model_name, day ORDER BY lat) AS le,
           count(lat) OVER (PARTITION BY model_name, day) AS n
    FROM t WHERE lat IS NOT NULL
), p AS (
    SELECT model_name, day, min(lat) AS p50 FROM r WHERE le * 2 >= n GROUP BY 1, 2
)
SELECT t.model_name, t.day, count(DISTINCT conv_id) AS conversations, count(*) AS messages,
       count(*) FILTER (WHERE role = 'assistant') AS assistant_messages,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens, coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
       count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS failed, any_value(p.p50) AS p50_latency_s
FROM t LEFT JOIN p ON p.model_name IS NOT DISTINCT FROM t.model_name AND p.day IS NOT DISTINCT FROM t.day
GROUP BY t.model_name, t.day

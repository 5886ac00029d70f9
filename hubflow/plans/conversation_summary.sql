-- Owner, model, turns, span, tokens, failures and user characters per conversation.
WITH m AS (
    SELECT * FROM model_requests QUALIFY row_number() OVER (PARTITION BY record_id) = 1
)
SELECT conv_id, arg_min(user_id, (turn, record_id)) AS user_id, arg_min(model_name, (turn, record_id)) AS model_name,
       arg_min(feature, (turn, record_id)) AS feature, count(*) AS messages, max(turn) AS max_turn,
       min(ts)::TIMESTAMP AS first_ts, max(ts)::TIMESTAMP AS last_ts,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens, coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
       count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS failed,
       coalesce(sum(CASE WHEN role = 'user' THEN coalesce(length(content), 0) END), 0)::BIGINT AS user_chars
FROM m GROUP BY conv_id

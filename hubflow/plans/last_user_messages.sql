-- The latest user message of each conversation.
WITH m AS (
    SELECT * FROM model_requests QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), r AS (
    SELECT conv_id, CAST(row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC, ts DESC, record_id DESC) AS INTEGER) AS rank,
           record_id, turn, content
    FROM m WHERE role = 'user'
)
SELECT * FROM r WHERE rank <= 1

-- Contents cut into pieces of 2,000 code points.
WITH m AS (
    SELECT * FROM model_requests QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), c AS (
    SELECT record_id, content, unnest(range(0, CAST(ceil(length(content) / 2000) AS BIGINT))) AS i FROM m WHERE length(content) > 0
)
SELECT record_id, CAST(i AS INTEGER) AS chunk_no, CAST(i * 2000 AS INTEGER) AS start_char, substring(content, i * 2000 + 1, 2000) AS chunk_text
FROM c

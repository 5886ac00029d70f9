-- Model per request from the feature settings, falling back to feature ''.
WITH m AS (
    SELECT * FROM model_requests QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), s(feature, model, rank, id) AS (
    VALUES ('chat', 'hub-chat-large', 1, 1), ('chat', 'hub-chat-small', 2, 2), ('code_review', 'hub-coder-7b', 1, 3),
           ('', 'tiny-router', 1, 4), ('', 'hub-chat-small', 1, 5)
), c AS (
    SELECT feature, arg_min(model, (rank, id)) AS model FROM s GROUP BY 1
)
SELECT m.record_id, m.feature, coalesce(o.model, d.model) AS resolved_model,
       o.model IS NULL AND d.model IS NOT NULL AS via_fallback
FROM m LEFT JOIN c o ON o.feature = m.feature LEFT JOIN c d ON d.feature = ''

-- One row per distinct message with its UTC day; copies are equal rows.
SELECT record_id, conv_id, turn, role, content, user_id, model_name, feature, ts, CAST(ts AS DATE) AS day
FROM (SELECT DISTINCT ON (record_id) * FROM model_requests)

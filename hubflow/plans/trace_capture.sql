-- Metadata-only traces: lengths and latency, no message text.
WITH m AS (
    SELECT * FROM model_requests QUALIFY row_number() OVER (PARTITION BY record_id) = 1
)
SELECT record_id, conv_id, turn, role, model_name, ts::TIMESTAMP AS ts, CAST(length(content) AS INTEGER) AS content_chars,
       CAST(NULL AS VARCHAR) AS content_preview, TRY_CAST(regexp_replace(latency, 's$', '') AS DOUBLE) AS latency_s, status, trace_id
FROM m

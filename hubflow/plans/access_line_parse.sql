-- Typed request records from access lines of parsable records.
WITH d AS (
    SELECT DISTINCT ON (file_path, byte_offset) file_path, byte_offset, line FROM pod_logs
), r AS (
    SELECT file_path, byte_offset,
           CASE WHEN json_valid(line) THEN json_extract_string(line, '$.stream') END AS stream,
           CASE WHEN json_valid(line) THEN json_extract_string(line, '$.log') END AS log,
           TRY_CAST(CASE WHEN json_valid(line) THEN json_extract_string(line, '$.time') END AS TIMESTAMPTZ) AS time
    FROM d
    WHERE CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN json_type(line, '$.log') = 'VARCHAR' ELSE false END
), a AS (
    SELECT file_path, byte_offset, regexp_extract(log, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([A-Z]+) \[req ([0-9a-f]+)\] ([^ \n]+) ([^ \n]+) (\d{3}) (\d+)ms\n\z',
        ['ts', 'level', 'request_id', 'method', 'path', 'status', 'latency']) AS m
    FROM r
)
SELECT file_path, byte_offset, TRY_STRPTIME(m.ts, '%Y-%m-%d %H:%M:%S') AS logged_at, m.level, m.request_id, m.method, m.path,
       CAST(m.status AS INTEGER) AS status, TRY_CAST(m.latency AS BIGINT) AS latency_ms
FROM a WHERE m.ts <> ''

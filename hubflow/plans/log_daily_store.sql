-- Parsable records per UTC day of their time (NULL day for records without time).
WITH d AS (
    SELECT DISTINCT ON (file_path, byte_offset) file_path, byte_offset, line FROM pod_logs
), r AS (
    SELECT file_path, byte_offset,
           CASE WHEN json_valid(line) THEN json_extract_string(line, '$.stream') END AS stream,
           CASE WHEN json_valid(line) THEN json_extract_string(line, '$.log') END AS log,
           TRY_CAST(CASE WHEN json_valid(line) THEN json_extract_string(line, '$.time') END AS TIMESTAMPTZ) AS time
    FROM d
    WHERE CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN json_type(line, '$.log') = 'VARCHAR' ELSE false END
)
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records FROM r GROUP BY 1

-- Per log file: distinct lines, first and end offsets, gaps, overlaps and re-read rows.
WITH n AS (
    SELECT file_path, count(*) AS rows FROM pod_logs GROUP BY 1
), d AS (
    SELECT DISTINCT ON (file_path, byte_offset) file_path, byte_offset, strlen(line) + 1 AS len FROM pod_logs
), w AS (
    SELECT *, lag(byte_offset + len) OVER (PARTITION BY file_path ORDER BY byte_offset) AS prev_end FROM d
)
SELECT w.file_path, count(*) AS lines, min(byte_offset) AS first_offset,
       arg_max(byte_offset + len, byte_offset) AS end_offset,
       count(*) FILTER (WHERE byte_offset > prev_end) AS gaps,
       count(*) FILTER (WHERE byte_offset < prev_end) AS overlaps,
       any_value(n.rows) - count(*) AS reread_rows
FROM w JOIN n USING (file_path) GROUP BY w.file_path

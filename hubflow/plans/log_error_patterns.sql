-- Error lines of known pods by service and pattern: the last line that is not empty, runs with digits as '#'.
WITH d AS (
    SELECT DISTINCT ON (file_path, byte_offset) file_path, byte_offset, line FROM pod_logs
), r AS (
    SELECT file_path, byte_offset,
           CASE WHEN json_valid(line) THEN json_extract_string(line, '$.stream') END AS stream,
           CASE WHEN json_valid(line) THEN json_extract_string(line, '$.log') END AS log,
           TRY_CAST(CASE WHEN json_valid(line) THEN json_extract_string(line, '$.time') END AS TIMESTAMPTZ) AS time
    FROM d
    WHERE CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN json_type(line, '$.log') = 'VARCHAR' ELSE false END
), e AS (
    SELECT r.*, regexp_extract(file_path, '(?:^|/)([^/_]+)_([^/_]+)_([^/]+)-([0-9a-f]{64})\.log$', 1) AS pod_name_f,
           regexp_extract(file_path, '(?:^|/)([^/_]+)_([^/_]+)_([^/]+)-([0-9a-f]{64})\.log$', 2) AS namespace_f,
           regexp_extract(file_path, '(?:^|/)([^/_]+)_([^/_]+)_([^/]+)-([0-9a-f]{64})\.log$', 3) AS container_f
    FROM r
), x AS (
    SELECT e.file_path, e.byte_offset, e.stream, e.log, e.time,
           nullif(e.namespace_f, '') AS namespace, nullif(e.pod_name_f, '') AS pod_name, nullif(e.container_f, '') AS container_name,
           g.pod_uid, g.service_name, g.node_name, g.labels
    FROM e LEFT JOIN pod_registry g ON g.namespace = nullif(e.namespace_f, '') AND g.pod_name = nullif(e.pod_name_f, '')
), p AS (
    SELECT *, regexp_replace(list_last(string_split(rtrim(log, chr(10)), chr(10))), '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern
    FROM x WHERE stream = 'stderr' AND pod_uid IS NOT NULL AND time IS NOT NULL
)
SELECT service_name, pattern, count(*) AS lines, count(DISTINCT (namespace, pod_name)) AS pods,
       min(time) AS first_seen, max(time) AS last_seen, min(time) >= TIMESTAMPTZ '2026-11-24 00:00:00+00' AS is_new
FROM p GROUP BY service_name, pattern

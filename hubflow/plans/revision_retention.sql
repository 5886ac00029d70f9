-- Keep decision and reason per pod from activity, age, last use and rank among inactive revisions.
WITH d AS (
    SELECT DISTINCT ON (file_path, byte_offset) file_path, byte_offset, line FROM pod_logs
), r AS (
    SELECT file_path,
           TRY_CAST(CASE WHEN json_valid(line) THEN json_extract_string(line, '$.time') END AS TIMESTAMPTZ) AS time
    FROM d
    WHERE CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN json_type(line, '$.log') = 'VARCHAR' ELSE false END
), e AS (
    SELECT g.pod_uid, max(r.time) AS last_log
    FROM r JOIN pod_registry g
      ON g.pod_name = nullif(regexp_extract(r.file_path, '(?:^|/)([^/_]+)_([^/_]+)_([^/]+)-([0-9a-f]{64})\.log$', 1), '')
     AND g.namespace = nullif(regexp_extract(r.file_path, '(?:^|/)([^/_]+)_([^/_]+)_([^/]+)-([0-9a-f]{64})\.log$', 2), '')
    GROUP BY 1
), p AS (
    SELECT g.*, coalesce(e.last_log, g.started_at) AS last_used, g.deleted_at IS NULL AS active FROM pod_registry g LEFT JOIN e USING (pod_uid)
), k AS (
    SELECT *, CASE WHEN NOT active THEN row_number() OVER (PARTITION BY service_name, active ORDER BY last_used DESC NULLS LAST, pod_uid) END AS irank FROM p
), z AS (
    SELECT pod_uid, service_name, last_used, irank,
           CASE WHEN active THEN 'active'
                WHEN started_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 48 HOUR AND started_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00' THEN 'recent_create'
                WHEN last_used >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 15 HOUR AND last_used <= TIMESTAMPTZ '2026-12-01 00:00:00+00' THEN 'recent_use'
                WHEN irank <= 20 THEN 'min_retained' ELSE 'none' END AS reason
    FROM k
)
SELECT pod_uid, service_name, last_used::TIMESTAMP AS last_used, reason <> 'none' AND coalesce(irank <= 1000, true) AS keep, reason FROM z

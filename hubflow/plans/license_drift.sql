-- Assets whose licence is not the one that the last upsert naming a licence states for their path.
WITH c AS (
    SELECT DISTINCT ON (change_id) *, translate(license, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k
    FROM mirror_changes
), live AS (
    SELECT repo_path FROM c GROUP BY repo_path HAVING arg_max(op, (version, change_id)) <> 'delete'
), said AS (
    SELECT *, lag(k) OVER w AS previous, row_number() OVER w AS place
    FROM c WHERE op = 'upsert' AND license IS NOT NULL
    WINDOW w AS (PARTITION BY repo_path ORDER BY version, change_id)
), upstream AS (
    SELECT repo_path, arg_max(license, place) AS license, arg_max(k, place) AS k,
           arg_max(changed_at, place) FILTER (WHERE previous IS DISTINCT FROM k) AS since
    FROM said WHERE repo_path IN (SELECT repo_path FROM live) GROUP BY repo_path
)
SELECT a.asset_id, r.repo_id, r.path, a.license AS stored_license, u.license AS upstream_license, u.since
FROM repo_assets a JOIN repositories r ON r.repo_id = a.repository_id JOIN upstream u ON u.repo_path = r.path
WHERE translate(a.license, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IS DISTINCT FROM u.k

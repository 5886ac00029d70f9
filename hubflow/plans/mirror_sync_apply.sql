-- The mirrored catalog after applying the whole change feed.
WITH changes AS (SELECT DISTINCT * FROM mirror_changes),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_path ORDER BY version DESC, change_id DESC) AS rn
        FROM changes) WHERE rn = 1
),
current AS (
    SELECT * FROM (
        SELECT path, repo_type, downloads, description,
               row_number() OVER (PARTITION BY path ORDER BY repo_id) AS rn
        FROM repositories WHERE starts_with(path, 'MIR_')) WHERE rn = 1
)
SELECT coalesce(w.repo_path, c.path) AS repo_path,
       coalesce(w.repo_type, c.repo_type) AS repo_type,
       coalesce(w.downloads, c.downloads) AS downloads,
       coalesce(w.description, c.description) AS description,
       w.version AS applied_version,
       c.path IS NULL AS is_new
FROM current c FULL OUTER JOIN winners w ON c.path = w.repo_path
WHERE coalesce(w.op, 'upsert') <> 'delete'

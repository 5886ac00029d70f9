-- Ids for paths first seen in the mirror feed, after the largest repository id.
WITH winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_path ORDER BY version DESC, change_id DESC) AS rn
        FROM mirror_changes) WHERE rn = 1
), new_paths AS (
    SELECT repo_path FROM winners
    WHERE op = 'upsert' AND repo_path NOT IN (SELECT path FROM repositories)
)
SELECT repo_path,
       (coalesce((SELECT max(repo_id) FROM repositories), 0) + row_number() OVER (ORDER BY repo_path))::BIGINT AS repo_id
FROM new_paths

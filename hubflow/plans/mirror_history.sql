-- Every upsert that was ever the highest version of its path so far, and how long it stayed so.
WITH c AS (
    SELECT DISTINCT ON (change_id) * FROM mirror_changes
), forced AS (
    SELECT * FROM c WHERE NOT EXISTS (
        SELECT 1 FROM c o WHERE o.repo_path = c.repo_path AND o.changed_at <= c.changed_at
            AND (o.version > c.version OR (o.version = c.version AND o.change_id > c.change_id)))
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY repo_path ORDER BY changed_at) AS valid_to FROM forced
)
SELECT change_id, repo_path, version, repo_type, downloads, license, description, changed_at AS valid_from, valid_to
FROM periods WHERE op = 'upsert'

-- Rows deleted and kept per table when purging mirrored content (prefix MIR_, source upstream).
WITH purged_ns AS (
    SELECT * FROM hub_namespaces WHERE mirrored AND starts_with(path, 'MIR_')
), purged_repos AS (
    SELECT repo_id FROM repositories WHERE source = 'upstream' AND starts_with(path, 'MIR_')
), counts AS (
    SELECT 'hub_users' AS table_name,
           (SELECT count(*) FROM hub_users WHERE starts_with(username, 'MIR_')
                AND user_id IN (SELECT user_id FROM purged_ns)) AS deleted,
           (SELECT count(*) FROM hub_users) AS total
    UNION ALL SELECT 'hub_namespaces', (SELECT count(*) FROM purged_ns), (SELECT count(*) FROM hub_namespaces)
    UNION ALL SELECT 'repositories', (SELECT count(*) FROM purged_repos), (SELECT count(*) FROM repositories)
    UNION ALL SELECT 'repo_assets',
           (SELECT count(*) FROM repo_assets WHERE repository_id IN (SELECT repo_id FROM purged_repos)),
           (SELECT count(*) FROM repo_assets)
    UNION ALL SELECT 'repo_files',
           (SELECT count(*) FROM repo_files WHERE repository_id IN (SELECT repo_id FROM purged_repos)),
           (SELECT count(*) FROM repo_files)
    UNION ALL SELECT 'mirror_changes', (SELECT count(*) FROM mirror_changes), (SELECT count(*) FROM mirror_changes)
)
SELECT table_name, deleted::BIGINT AS deleted_rows, (total - deleted)::BIGINT AS kept_rows FROM counts
UNION ALL
SELECT 'total', sum(deleted)::BIGINT, sum(total - deleted)::BIGINT FROM counts

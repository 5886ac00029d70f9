-- Child rows whose parent reference is NULL or points to no parent.
SELECT 'hub_namespaces' AS child_table, 'user_id' AS child_column, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS null_refs,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM hub_users))::BIGINT AS dangling_refs
FROM hub_namespaces
UNION ALL
SELECT 'repositories', 'namespace_id', count(*),
       count(*) FILTER (WHERE namespace_id IS NULL),
       count(*) FILTER (WHERE namespace_id IS NOT NULL AND namespace_id NOT IN (SELECT namespace_id FROM hub_namespaces))
FROM repositories
UNION ALL
SELECT 'repo_assets', 'repository_id', count(*),
       count(*) FILTER (WHERE repository_id IS NULL),
       count(*) FILTER (WHERE repository_id IS NOT NULL AND repository_id NOT IN (SELECT repo_id FROM repositories))
FROM repo_assets
UNION ALL
SELECT 'repo_files', 'repository_id', count(*),
       count(*) FILTER (WHERE repository_id IS NULL),
       count(*) FILTER (WHERE repository_id IS NOT NULL AND repository_id NOT IN (SELECT repo_id FROM repositories))
FROM repo_files

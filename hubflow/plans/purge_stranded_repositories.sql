-- Repositories that a purge of mirrored content (prefix MIR_, source upstream) keeps without their namespace or its owner.
WITH gone_ns AS (
    SELECT * FROM hub_namespaces WHERE mirrored AND starts_with(path, 'MIR_')
), gone_users AS (
    SELECT user_id FROM hub_users WHERE starts_with(username, 'MIR_') AND user_id IN (SELECT user_id FROM gone_ns)
), kept AS (
    SELECT * FROM repositories WHERE (source = 'upstream' AND starts_with(path, 'MIR_')) IS NOT TRUE
), stranded AS (
    SELECT k.repo_id, k.path, k.private,
           CASE WHEN k.namespace_id IN (SELECT namespace_id FROM gone_ns) THEN 'namespace'
                WHEN n.user_id IN (SELECT user_id FROM gone_users) THEN 'owner' END AS reason
    FROM kept k JOIN hub_namespaces n USING (namespace_id)
)
SELECT repo_id, path, private, reason,
       (SELECT count(*) FROM repo_files f WHERE f.repository_id = repo_id) AS files,
       (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM repo_files f WHERE f.repository_id = repo_id) AS size_bytes
FROM stranded WHERE reason IS NOT NULL

-- Storage per namespace, distinct content counted once per namespace.
WITH located AS (
    SELECT n.namespace_id, n.path, f.repository_id, f.sha, f.size_bytes, f.lfs
    FROM repo_files f
    JOIN repositories r ON f.repository_id = r.repo_id
    JOIN hub_namespaces n ON r.namespace_id = n.namespace_id
), uniq AS (
    SELECT namespace_id, sum(size_bytes) AS unique_bytes
    FROM (SELECT DISTINCT namespace_id, sha, size_bytes FROM located) GROUP BY namespace_id
)
SELECT l.namespace_id, l.path,
       count(DISTINCT l.repository_id)::BIGINT AS repo_count,
       count(*)::BIGINT AS file_count,
       sum(l.size_bytes)::BIGINT AS total_bytes,
       coalesce(sum(l.size_bytes) FILTER (WHERE l.lfs), 0)::BIGINT AS lfs_bytes,
       any_value(u.unique_bytes)::BIGINT AS unique_bytes
FROM located l JOIN uniq u USING (namespace_id)
GROUP BY l.namespace_id, l.path

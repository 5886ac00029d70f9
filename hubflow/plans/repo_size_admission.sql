-- Repositories over the mirror size cap and files above 50 MiB outside LFS.
SELECT r.repo_id, r.repo_type,
       sum(f.size_bytes)::BIGINT AS total_bytes,
       count(*)::BIGINT AS file_count,
       count(*) FILTER (WHERE coalesce(f.lfs, false) = false AND f.size_bytes > 52428800)::BIGINT AS oversize_plain_files,
       (r.repo_type IN ('model', 'dataset') AND sum(f.size_bytes) > 536870912000) AS over_cap,
       (NOT (r.repo_type IN ('model', 'dataset') AND sum(f.size_bytes) > 536870912000)
        AND count(*) FILTER (WHERE coalesce(f.lfs, false) = false AND f.size_bytes > 52428800) = 0) AS admitted
FROM repo_files f JOIN repositories r ON f.repository_id = r.repo_id
GROUP BY r.repo_id, r.repo_type

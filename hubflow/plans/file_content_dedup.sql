-- One keeper per content hash and the bytes its copies take.
SELECT sha, min(file_id) AS keeper_file_id, count(*)::BIGINT AS copies,
       arg_min(size_bytes, file_id) AS size_bytes,
       (sum(size_bytes) - arg_min(size_bytes, file_id))::BIGINT AS saved_bytes
FROM repo_files GROUP BY sha

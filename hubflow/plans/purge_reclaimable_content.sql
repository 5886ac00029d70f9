-- Contents whose every file belongs to a mirrored upstream repository.
WITH f AS (
    SELECT f.*, r.repo_id IS NOT NULL AS goes
    FROM repo_files f LEFT JOIN (SELECT repo_id FROM repositories WHERE source = 'upstream' AND starts_with(path, 'MIR_')) r
        ON f.repository_id = r.repo_id
)
SELECT sha, count(*) AS files, arg_min(size_bytes, file_id) AS size_bytes FROM f GROUP BY sha HAVING bool_and(goes)

-- The ten most downloaded public repositories of each type.
SELECT repo_type, rank::INTEGER AS rank, repo_id, path, downloads FROM (
    SELECT repo_type, repo_id, path, downloads,
           row_number() OVER (PARTITION BY repo_type ORDER BY downloads DESC, repo_id) AS rank
    FROM repositories WHERE private = false)
WHERE rank <= 10

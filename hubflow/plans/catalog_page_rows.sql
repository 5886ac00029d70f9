-- Pages of one hundred repositories in (path, repo_id) order.
SELECT repo_id, ((rn - 1) // 100)::BIGINT AS page, ((rn - 1) % 100)::INTEGER AS position_in_page
FROM (SELECT repo_id, row_number() OVER (ORDER BY path, repo_id) AS rn FROM repositories)

-- Words of the public repositories with their BM25 score (k1 1.2, b 0.75).
WITH t AS (
    SELECT repo_id, regexp_extract_all(path || ' ' || coalesce(description, ''), '[\p{L}\p{M}\p{Nd}]+') AS words
    FROM repositories WHERE NOT private
), s AS (
    SELECT count(*) AS n, avg(len(words)) AS average FROM t
), p AS (
    SELECT word, repo_id, count(*) AS occurrences, any_value(length) AS length
    FROM (SELECT repo_id, len(words) AS length, lower(unnest(words)) AS word FROM t) GROUP BY word, repo_id
), h AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS holders FROM p
)
SELECT word, repo_id, occurrences,
       ln(1 + (n - holders + 0.5) / (holders + 0.5)) * occurrences * 2.2
           / (occurrences + 1.2 * (0.25 + 0.75 * length / average)) AS score
FROM h CROSS JOIN s

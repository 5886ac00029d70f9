-- Messages per UTC day whose account no longer exists after a purge of mirrored content, and those that stay.
WITH m AS (
    SELECT DISTINCT ON (record_id) record_id, user_id, ts FROM model_requests
), kept AS (
    SELECT user_id FROM hub_users WHERE NOT (starts_with(username, 'MIR_') AND user_id IN (
        SELECT user_id FROM hub_namespaces WHERE mirrored AND starts_with(path, 'MIR_') AND user_id IS NOT NULL))
), x AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, user_id, user_id NOT IN (SELECT user_id FROM kept) AS gone FROM m
)
SELECT day, count(*) FILTER (WHERE gone) AS erased, count(*) FILTER (WHERE NOT gone) AS kept,
       count(DISTINCT user_id) FILTER (WHERE gone) AS erased_users
FROM x GROUP BY day

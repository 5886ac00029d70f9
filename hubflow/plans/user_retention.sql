-- Users of each weekly cohort that are active again in each later week.
WITH a AS (
    SELECT DISTINCT user_id, date_trunc('week', ts AT TIME ZONE 'UTC')::DATE AS week FROM model_requests WHERE role = 'user'
), c AS (
    SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id
), sizes AS (
    SELECT cohort_week, count(*) AS users FROM c GROUP BY cohort_week
), grid AS (
    SELECT cohort_week, users, unnest(generate_series(cohort_week, (SELECT max(week) FROM a), INTERVAL 7 DAY))::DATE AS week FROM sizes
), active AS (
    SELECT cohort_week, week, count(*) AS n FROM a JOIN c USING (user_id) GROUP BY cohort_week, week
)
SELECT cohort_week, week, users, coalesce(n, 0) AS active_users, coalesce(n, 0) / users AS share
FROM grid LEFT JOIN active USING (cohort_week, week)

-- Ten-minute digests per recipient, cut greedily so that none exceeds 20,480 bytes.
WITH RECURSIVE m AS (
    SELECT user_id, event_id, ts, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
           coalesce(strlen(props), 0) + 1 AS size
    FROM (SELECT DISTINCT * FROM events)
), o AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, window_start ORDER BY ts, event_id) AS i FROM m
), walk AS (
    SELECT user_id, window_start, i, event_id, size, 0 AS digest_no, size AS acc FROM o WHERE i = 1
    UNION ALL
    SELECT o.user_id, o.window_start, o.i, o.event_id, o.size,
           CASE WHEN w.acc + o.size > 20480 THEN w.digest_no + 1 ELSE w.digest_no END,
           CASE WHEN w.acc + o.size > 20480 THEN o.size ELSE w.acc + o.size END
    FROM walk w JOIN o ON o.user_id IS NOT DISTINCT FROM w.user_id
                       AND o.window_start IS NOT DISTINCT FROM w.window_start AND o.i = w.i + 1
)
SELECT user_id, window_start, CAST(digest_no AS INTEGER) AS digest_no, count(*) AS messages, sum(size) AS bytes,
       arg_min(event_id, i) AS first_event_id, arg_max(event_id, i) AS last_event_id
FROM walk GROUP BY user_id, window_start, digest_no

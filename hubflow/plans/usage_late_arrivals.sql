-- Events, events over an hour late and the longest delay per UTC day of ts.
WITH u AS (
    SELECT * FROM usage_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT CAST(ts AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late_events,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_s
FROM u GROUP BY 1

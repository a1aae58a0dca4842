-- Each valid message with its district's messages so far in the last one and five minutes.
SELECT
    *,
    place - count(*) OVER (
        arrivals RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 60 SECONDS PRECEDING
    ) AS event_count,
    place - count(*) OVER (
        arrivals RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 300 SECONDS PRECEDING
    ) AS five_minute_count
FROM valid_events
WINDOW arrivals AS (PARTITION BY district ORDER BY arrived_at)

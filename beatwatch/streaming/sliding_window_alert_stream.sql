SELECT district, window_start, window_start + INTERVAL 5 MINUTES AS window_end,
    count(*) AS event_count
FROM (
    SELECT district, date_trunc('minute', arrived_at) - to_minutes(unnest(range(5))) AS window_start
    FROM valid_events
)
GROUP BY ALL
HAVING event_count > 100

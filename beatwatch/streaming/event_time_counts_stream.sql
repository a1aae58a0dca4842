SELECT
    district,
    hour_start,
    count(*) FILTER (arrived_at < hour_start + INTERVAL 2 HOURS) AS on_time_count,
    count(*) FILTER (arrived_at >= hour_start + INTERVAL 2 HOURS) AS late_count
FROM (SELECT *, date_trunc('hour', occurred_at) AS hour_start FROM valid_events)
WHERE hour_start IS NOT NULL
GROUP BY ALL

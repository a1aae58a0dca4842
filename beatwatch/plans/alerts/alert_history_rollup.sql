SELECT
    district,
    hour(raised_at) AS hour,
    count(*) AS alert_count,
    count(DISTINCT raised_at::DATE) AS active_days,
    max(event_count) AS peak_event_count,
    max(raised_at) AS last_raised_at
FROM stored_alerts
GROUP BY ALL

WITH gaps AS (
    SELECT *,
        lag(raised_at) OVER (PARTITION BY district ORDER BY raised_at, alert_id) AS previous_at
    FROM stored_alerts
    WHERE district IS NOT NULL AND raised_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (raised_at > previous_at + INTERVAL 60 SECONDS)
        OVER (PARTITION BY district ORDER BY raised_at, alert_id) AS episode
    FROM gaps
)
SELECT
    district,
    min(raised_at) AS started_at,
    max(raised_at) AS ended_at,
    first(alert_id ORDER BY raised_at, alert_id) AS first_alert_id,
    count(*) AS alert_count,
    max(event_count) AS peak_event_count
FROM numbered
GROUP BY district, episode

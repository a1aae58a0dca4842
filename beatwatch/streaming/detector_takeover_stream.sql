SELECT *, (SELECT count(*) FROM alert_logs) + (SELECT count(*) FROM burst_alerts) AS logged_alerts
FROM (
    SELECT alert_id AS id, district, raised_at AS "timestamp", event_count, threshold, severity
    FROM stored_alerts
    UNION ALL
    SELECT
        (SELECT coalesce(max(alert_id), 0) FROM stored_alerts)
            + row_number() OVER (ORDER BY arrived_at, message_id),
        try_cast(district AS INT), arrived_at, event_count, 5, 'HIGH'
    FROM burst_alerts
)

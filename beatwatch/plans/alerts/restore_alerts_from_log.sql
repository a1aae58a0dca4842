SELECT district, raised_at, event_count, threshold, severity, log_id
FROM logged_alerts
ANTI JOIN stored_alerts USING (district, raised_at)
WHERE district IS NOT NULL AND raised_at IS NOT NULL
QUALIFY log_id = min(log_id) OVER (PARTITION BY district, raised_at)

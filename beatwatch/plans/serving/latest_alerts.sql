SELECT row_number() OVER (ORDER BY raised_at DESC NULLS LAST, alert_id) AS position, *
FROM stored_alerts
QUALIFY position <= 100

WITH stored AS (
    SELECT *, row_number() OVER (PARTITION BY district, raised_at) AS nth
    FROM stored_alerts
), logged AS (
    SELECT *, row_number() OVER (PARTITION BY district, raised_at) AS nth
    FROM logged_alerts
)
SELECT
    raised_at::DATE AS alert_day,
    district,
    count(alert_id) AS stored_count,
    count(log_id) AS logged_count,
    count(alert_id) FILTER (log_id IS NOT NULL) AS matched,
    count(*) FILTER (log_id IS NULL) AS only_stored,
    count(*) FILTER (alert_id IS NULL) AS only_logged
FROM stored
FULL JOIN logged USING (district, raised_at, nth)
GROUP BY ALL

WITH newest AS (
    SELECT *, row_number() OVER (ORDER BY raised_at DESC NULLS LAST, alert_id) AS place
    FROM stored_alerts
    QUALIFY place <= 100
)
SELECT 'recent' AS panel, place AS position, district::VARCHAR AS label,
    event_count::DOUBLE AS amount, raised_at
FROM newest WHERE place <= 10
UNION ALL
SELECT 'total_alerts', 1, NULL, count(*), NULL FROM stored_alerts
UNION ALL
SELECT 'logged_alerts', 1, NULL, count(*), NULL FROM alert_logs
UNION ALL
SELECT 'latest_district', 1, (SELECT district::VARCHAR FROM newest WHERE place = 1), NULL, NULL
UNION ALL
SELECT 'by_hour', row_number() OVER (ORDER BY hour(raised_at) NULLS FIRST),
    hour(raised_at)::VARCHAR, count(*), NULL
FROM newest GROUP BY hour(raised_at)
UNION ALL
SELECT 'by_district', row_number() OVER (ORDER BY district NULLS FIRST),
    district::VARCHAR, count(*), NULL
FROM newest GROUP BY district
UNION ALL
SELECT 'top_rates', row_number() OVER (ORDER BY arrest_rate DESC, label NULLS FIRST) AS place,
    label, arrest_rate, NULL
FROM crime_totals WHERE dimension = 'type' QUALIFY place <= 15

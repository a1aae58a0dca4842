SELECT
    'crime_trends' AS table_name,
    year(occurred_at) AS year,
    month(occurred_at) AS month,
    dayname(occurred_at) AS day_of_week,
    NULL AS crime_type,
    count(*) AS crime_count,
    NULL AS total_crimes,
    NULL AS total_arrests,
    NULL AS arrest_rate
FROM typed_incidents
GROUP BY year, month, day_of_week
UNION ALL
SELECT 'arrest_rates', NULL, NULL, NULL, label, NULL, total, arrests, arrest_rate::DECIMAL(10, 2)
FROM crime_totals
WHERE dimension = 'type'

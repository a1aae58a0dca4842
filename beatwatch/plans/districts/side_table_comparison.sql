SELECT
    side_table,
    row_number() OVER (
        PARTITION BY side_table ORDER BY total_crimes DESC, district NULLS FIRST
    ) AS position,
    * EXCLUDE (side_table)
FROM (
    SELECT 'violence' AS side_table, district, crime_count AS total_crimes,
        violence_count AS side_count, rounded_rate AS arrest_rate
    FROM district_counts WHERE violence_count > 0
    UNION ALL
    SELECT 'offenders', district, crime_count, offender_count, rounded_rate
    FROM district_counts WHERE offender_count > 0
    UNION ALL
    SELECT 'arrests', label, total, NULL, arrest_rate
    FROM crime_totals WHERE dimension = 'district'
)
QUALIFY position <= 15

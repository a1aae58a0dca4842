SELECT 'arrests' AS comparison, district, crime_count, arrest_count AS other_count,
    arrest_count / crime_count * 100 AS measure
FROM district_counts WHERE arrest_count > 0
UNION ALL
SELECT 'violence', district, crime_count, violence_count, rounded_rate
FROM district_counts WHERE violence_count > 0
UNION ALL
SELECT 'offenders', district, crime_count, offender_count, crime_count / offender_count
FROM district_counts WHERE offender_count > 0

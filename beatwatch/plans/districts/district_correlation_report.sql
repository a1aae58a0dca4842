SELECT 'top_rates' AS section,
    row_number() OVER (ORDER BY arrest_rate DESC, label NULLS FIRST) AS position,
    label AS district, total AS total_crimes, arrests AS total_arrests, arrest_rate,
    NULL AS violence_count, NULL AS pearson_r
FROM crime_totals WHERE dimension = 'district' QUALIFY position <= 15
UNION ALL
SELECT 'violence', row_number() OVER (ORDER BY crime_count DESC, district) AS position,
    district, crime_count, arrest_count, rounded_rate, violence_count, NULL
FROM district_counts WHERE violence_count > 0 QUALIFY position <= 15
UNION ALL
SELECT 'pearson', 1, NULL, NULL, NULL, NULL, NULL, round(nullif(corr(total, arrests), 'NaN'), 4)
FROM crime_totals WHERE dimension = 'district'

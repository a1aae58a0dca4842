SELECT 'top_types' AS section,
    row_number() OVER (ORDER BY total DESC, label NULLS FIRST) AS position,
    label, total, arrests, arrest_rate
FROM crime_totals WHERE dimension = 'type' QUALIFY position <= 10
UNION ALL
SELECT 'top_type_rates',
    row_number() OVER (ORDER BY arrest_rate DESC, label NULLS FIRST) AS position,
    label, total, arrests, arrest_rate
FROM crime_totals WHERE dimension = 'type' AND total > 100 QUALIFY position <= 10
UNION ALL
SELECT 'busiest_districts',
    row_number() OVER (ORDER BY total DESC, label NULLS FIRST) AS position,
    label, total, arrests, arrest_rate
FROM crime_totals WHERE dimension = 'district' QUALIFY position <= 15
UNION ALL
SELECT 'top_district_rates',
    row_number() OVER (ORDER BY arrest_rate DESC, label NULLS FIRST) AS position,
    label, total, arrests, arrest_rate
FROM crime_totals WHERE dimension = 'district' QUALIFY position <= 15

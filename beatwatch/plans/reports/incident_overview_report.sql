SELECT
    'records' AS section,
    1 AS position,
    NULL AS label,
    count(*) AS total,
    count(*) FILTER (arrest = 'true') AS arrests,
    (arrests / nullif(total, 0) * 100)::VARCHAR::DECIMAL(10, 2)::DOUBLE AS arrest_rate
FROM incidents
UNION ALL
SELECT 'top_types', row_number() OVER (ORDER BY total DESC, label NULLS FIRST) AS place,
    label, total, arrests, arrest_rate
FROM crime_totals WHERE dimension = 'type' QUALIFY place <= 10
UNION ALL
SELECT 'top_type_rates', row_number() OVER (ORDER BY arrest_rate DESC, label NULLS FIRST) AS place,
    label, total, arrests, arrest_rate
FROM crime_totals WHERE dimension = 'type' AND total > 50 QUALIFY place <= 10
UNION ALL
SELECT 'district_rates', row_number() OVER (ORDER BY label NULLS FIRST) AS place,
    label, total, arrests, arrest_rate
FROM crime_totals WHERE dimension = 'district' QUALIFY place <= 20
UNION ALL
SELECT 'busiest_districts', row_number() OVER (ORDER BY total DESC, label NULLS FIRST) AS place,
    label, total, arrests, arrest_rate
FROM crime_totals WHERE dimension = 'district' QUALIFY place <= 20

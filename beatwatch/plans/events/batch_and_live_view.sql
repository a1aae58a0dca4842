SELECT
    nullif(district, '') AS district,
    nullif(primary_type, '') AS primary_type,
    count(*) FILTER (NOT is_live) AS batch_count,
    count(*) FILTER (is_live) AS live_count,
    count(*) AS total_crimes,
    count(*) FILTER (arrest = 'true') AS total_arrests,
    (total_arrests / total_crimes * 100)::VARCHAR::DECIMAL(10, 2)::DOUBLE AS arrest_rate
FROM (
    SELECT district, primary_type, arrest, false AS is_live FROM incidents
    UNION ALL
    SELECT district, primary_type, arrest, true
    FROM last_reports
    ANTI JOIN incidents USING (case_number)
)
GROUP BY 1, 2

SELECT
    nullif(primary_type, '') AS crime_type,
    count(*) AS total_crimes,
    count(*) FILTER (arrest = 'true') AS total_arrests,
    (total_arrests / total_crimes * 100)::VARCHAR::DECIMAL(10, 2) AS arrest_rate
FROM last_reports
GROUP BY crime_type

SELECT
    primary_type AS crime_type,
    district_text,
    race,
    try_cast(district_text AS INT) AS district,
    total_crimes,
    count(*) AS total_arrests,
    (total_arrests / total_crimes * 100)::VARCHAR::DECIMAL(5, 2) AS arrest_rate
FROM (
    SELECT case_number, primary_type, district AS district_text,
        count(*) OVER (PARTITION BY primary_type, district) AS total_crimes
    FROM incidents
)
JOIN (SELECT DISTINCT case_number, race FROM arrests WHERE case_number <> '') USING (case_number)
GROUP BY primary_type, district_text, race, total_crimes

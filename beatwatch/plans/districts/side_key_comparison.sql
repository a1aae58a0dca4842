WITH filed AS (
    SELECT 'block' AS kind, block AS key, district FROM incidents
    UNION ALL
    SELECT 'case', case_number, district FROM incidents
), homes AS (
    SELECT kind, key, district
    FROM filed
    WHERE key <> '' AND district IS NOT NULL
    GROUP BY kind, key, district
    QUALIFY row_number() OVER (PARTITION BY kind, key ORDER BY count(*) DESC, district) = 1
), sides AS (
    SELECT 'offenders' AS side_table, 'block' AS kind, block AS key FROM offenders
    UNION ALL
    SELECT 'violence', 'case', case_number FROM violence
    UNION ALL
    SELECT 'arrests', 'case', case_number FROM arrests
), crimes AS (
    SELECT district, count(*) AS crime_count FROM incidents GROUP BY district
)
SELECT side_table, district, count(*) AS side_count, crime_count,
    crime_count / count(*) AS crime_per_record
FROM sides LEFT JOIN homes USING (kind, key) LEFT JOIN crimes USING (district)
GROUP BY side_table, district, crime_count

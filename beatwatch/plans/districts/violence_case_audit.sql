WITH checked AS (
    SELECT
        district,
        EXISTS (SELECT 1 FROM incidents WHERE case_number = victim.case_number) AS is_known,
        EXISTS (
            SELECT 1 FROM incidents
            WHERE case_number = victim.case_number AND district = victim.district
        ) AS has_text,
        EXISTS (
            SELECT 1 FROM incidents
            WHERE case_number = victim.case_number
                AND try_cast(district AS INT) = try_cast(victim.district AS INT)
        ) AS has_number
    FROM (SELECT district, nullif(case_number, '') AS case_number FROM violence) victim
)
SELECT
    district,
    count(*) AS violence_count,
    count(*) FILTER (has_text) AS same_district,
    count(*) FILTER (has_number AND NOT has_text) AS spelled_differently,
    count(*) FILTER (is_known AND NOT has_number AND NOT has_text) AS other_district,
    count(*) FILTER (NOT is_known) AS unknown_case
FROM checked
GROUP BY district

SELECT
    grouping(year, district, primary_type) AS rolled_up,
    year,
    district,
    primary_type,
    count(*) AS total_crimes,
    count(*) FILTER (arrested) AS total_arrests,
    (total_arrests / nullif(total_crimes, 0) * 100)::VARCHAR::DECIMAL(10, 2)::DOUBLE AS arrest_rate
FROM (SELECT *, year(occurred_at) AS year FROM typed_incidents)
GROUP BY CUBE (year, district, primary_type)
HAVING count(*) > 0

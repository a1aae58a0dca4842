-- Crimes, arrests and the rounded rate per type and per district.
-- By way of text, it is the double's shortest decimal form that is rounded, as in Spark.
SELECT
    dimension,
    label,
    count(*) AS total,
    count(*) FILTER (arrested) AS arrests,
    (arrests / total * 100)::VARCHAR::DECIMAL(10, 2)::DOUBLE AS arrest_rate
FROM (
    SELECT 'type' AS dimension, primary_type AS label, arrested FROM typed_incidents
    UNION ALL
    SELECT 'district', district, arrested FROM typed_incidents
)
GROUP BY dimension, label

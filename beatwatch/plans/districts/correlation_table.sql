SELECT
    correlation_type,
    district AS district_text,
    try_cast(district AS INT) AS district,
    value,
    json_object('crime_count', crime_count, 'other_count', other_count)::VARCHAR AS metadata
FROM (
    SELECT *, 'crime_vs_arrests' AS correlation_type, arrest_count AS other_count,
        arrest_count / crime_count * 100 AS value
    FROM district_counts
    UNION ALL
    SELECT *, 'crime_vs_violence', violence_count, violence_count
    FROM district_counts
    UNION ALL
    SELECT *, 'crime_per_offender', offender_count, crime_count / nullif(offender_count, 0)
    FROM district_counts
)
WHERE other_count > 0

SELECT
    original.primary_type,
    count(*) AS incident_count,
    count(*) FILTER (newest.exported_at <> original.exported_at) AS revised_count,
    count(*) FILTER (newest.primary_type IS DISTINCT FROM original.primary_type) AS retyped_count,
    count(*) FILTER (newest.date_text IS DISTINCT FROM original.date_text) AS redated_count,
    count(*) FILTER (newest.arrested > original.arrested) AS arrests_added,
    count(*) FILTER (newest.arrested < original.arrested) AS arrests_withdrawn
FROM (
    SELECT * FROM typed_incidents
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY exported_at) = 1
) original
JOIN current_incidents newest USING (incident_id)
GROUP BY ALL

WITH records AS (
    SELECT * FROM incidents
    QUALIFY row_number() OVER (
        PARTITION BY case_number ORDER BY exported_at DESC, incident_id DESC
    ) = 1
), compared AS (
    SELECT case_number, message_count, incident_id, [
        field[1] FOR field IN [
            ['date', report.date_text, records.date_text],
            ['block', report.block, records.block],
            ['primary_type', report.primary_type, records.primary_type],
            ['district', report.district, records.district],
            ['arrest', report.arrest, records.arrest],
            ['latitude', report.latitude, records.latitude],
            ['longitude', report.longitude, records.longitude]
        ] IF incident_id IS NOT NULL AND coalesce(field[2], '') <> coalesce(field[3], '')
    ] AS changed_fields
    FROM last_reports report
    LEFT JOIN records USING (case_number)
)
SELECT case_number, message_count, incident_id,
    if(incident_id IS NULL, 'new', if(changed_fields = [], 'same', 'changed')) AS status,
    changed_fields
FROM compared

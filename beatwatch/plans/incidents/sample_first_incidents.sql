SELECT
    row_number() OVER (ORDER BY incident_id, exported_at) AS position,
    incident_id, exported_at, case_number, date_text, block,
    primary_type, district, arrest, latitude, longitude
FROM incidents
QUALIFY position <= 50000

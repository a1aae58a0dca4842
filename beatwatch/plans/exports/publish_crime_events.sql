SELECT
    coalesce(case_number, '') AS case_number,
    coalesce(date_text, '') AS date,
    coalesce(block, '') AS block,
    coalesce(primary_type, '') AS primary_type,
    coalesce(district, '') AS district,
    coalesce(arrest, '') AS arrest,
    coalesce(latitude, '') AS latitude,
    coalesce(longitude, '') AS longitude
FROM export_records

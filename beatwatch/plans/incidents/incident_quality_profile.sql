SELECT
    date_trunc('month', exported_at)::DATE AS export_month,
    district,
    count(*) AS total,
    count(*) FILTER (has_coordinates) AS with_coordinates,
    count(*) FILTER (lat = 0 AND lon = 0) AS at_origin,
    count(*) FILTER (occurred_at IS NULL) AS bad_dates,
    count(*) FILTER (coalesce(arrest, '') NOT IN ('true', 'false')) AS odd_arrest_flags,
    count(*) FILTER (coalesce(case_number, '') = '') AS missing_case_numbers,
    count(*) - count(DISTINCT (incident_id, exported_at)) AS repeated_rows
FROM typed_incidents
GROUP BY ALL

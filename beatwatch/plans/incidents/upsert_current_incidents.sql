SELECT *, min(exported_at) OVER (PARTITION BY incident_id) AS first_exported_at
FROM incidents
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY exported_at DESC) = 1

-- Each incident once, as its latest export tells it.
SELECT *
FROM typed_incidents
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY exported_at DESC) = 1

-- Every incident with each of its predecessors: same type, within 200 metres and 24 hours.
WITH used AS (
    SELECT *, occurred_at::DATE AS crime_day, floor(lat * 100) AS band
    FROM current_incidents
    WHERE on_map AND occurred_at IS NOT NULL
), probes AS (
    SELECT *, unnest([band - 1, band, band + 1]) AS near_band
    FROM (SELECT *, unnest([crime_day, crime_day - 1]) AS near_day FROM used)
)
SELECT
    later.incident_id,
    later.primary_type,
    earlier.incident_id AS predecessor_id,
    earlier.occurred_at AS predecessor_at
FROM probes later
JOIN used earlier
    ON earlier.primary_type = later.primary_type
    AND earlier.crime_day = later.near_day
    AND earlier.band = later.near_band
WHERE (earlier.occurred_at, earlier.incident_id) < (later.occurred_at, later.incident_id)
    AND earlier.occurred_at >= later.occurred_at - INTERVAL 24 HOURS
    AND pow(sin(radians(later.lat - earlier.lat) / 2), 2)
        + cos(radians(later.lat)) * cos(radians(earlier.lat))
        * pow(sin(radians(later.lon - earlier.lon) / 2), 2)
        <= pow(sin(200 / 6371000 / 2), 2)

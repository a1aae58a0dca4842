WITH located AS (
    SELECT district, station_name,
        try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon
    FROM stations
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
), measured AS (
    SELECT district AS filed_under, [
        {
            station: station.district,
            meters: 2 * 6371000 * asin(sqrt(least(1,
                pow(sin(radians(lat - station.lat) / 2), 2)
                + cos(radians(lat)) * cos(radians(station.lat))
                * pow(sin(radians(lon - station.lon) / 2), 2)
            )))
        }
        FOR station IN directory
    ] AS trips
    FROM (SELECT *, (SELECT list(located) FROM located) AS directory FROM typed_incidents)
    WHERE on_map
), assigned AS (
    -- Equal distances can differ by some nanometres in doubles.
    SELECT filed_under,
        list_min([trip FOR trip IN trips IF trip.meters <= shortest + 2e-8]) AS nearest
    FROM (SELECT *, list_min([trip.meters FOR trip IN trips]) AS shortest FROM measured)
)
SELECT
    district,
    station_name,
    count(nearest) AS crime_count,
    count(*) FILTER (filed_under <> district) AS other_district_count,
    avg(nearest.meters) AS mean_meters,
    max(nearest.meters) AS max_meters
FROM located
LEFT JOIN assigned ON nearest.station = district
GROUP BY ALL

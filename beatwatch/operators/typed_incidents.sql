-- Every incident row with its time, arrest flag, coordinates and map cell worked out.
SELECT
    *,
    CASE
        WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d:\d\d [AP]M')
        THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p')
    END AS occurred_at,
    coalesce(arrest = 'true', false) AS arrested,
    try_cast(latitude AS DOUBLE) AS lat,
    try_cast(longitude AS DOUBLE) AS lon,
    coalesce(isfinite(lat) AND isfinite(lon), false) AS has_coordinates,
    has_coordinates AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0) AS on_map,
    try_cast(floor(lat * 500) AS INT) AS cell_y,
    try_cast(floor(lon * 500) AS INT) AS cell_x
FROM incidents

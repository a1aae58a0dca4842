WITH loaded AS (
    SELECT *, try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon
    FROM export_records
    WHERE is_loadable
)
SELECT 'incidents' AS table_name, count(*) AS row_count, count(*) AS crime_count FROM loaded
UNION ALL
SELECT 'crime_trends', count(DISTINCT [strftime(occurred_at, '%Y %m %A')]), count(*) FROM loaded
UNION ALL
SELECT 'arrest_rates', count(DISTINCT [primary_type]), count(*) FROM loaded
UNION ALL
SELECT 'correlations', count(DISTINCT district), count(*)
FROM loaded
WHERE district IN (SELECT district FROM loaded WHERE arrest = 'true')
UNION ALL
SELECT 'hotspots', least(5, count(DISTINCT (lat, lon))), count(*)
FROM loaded
WHERE isfinite(lat) AND isfinite(lon)

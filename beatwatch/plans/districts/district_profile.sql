WITH tagged AS (
    SELECT try_cast(district AS INT) AS number, 'incidents' AS source, arrest FROM incidents
    UNION ALL SELECT try_cast(district AS INT), 'violence', NULL FROM violence
    UNION ALL SELECT try_cast(district AS INT), 'offenders', NULL FROM offenders
    UNION ALL SELECT district, 'alerts', NULL FROM stored_alerts
    UNION ALL SELECT try_cast(district AS INT), 'stations', NULL FROM stations
)
SELECT
    number AS district,
    (
        SELECT station_name FROM stations
        WHERE try_cast(stations.district AS INT) = number
        ORDER BY stations.district LIMIT 1
    ) AS station_name,
    count(*) FILTER (source = 'incidents') AS crime_count,
    count(*) FILTER (arrest = 'true') AS arrest_count,
    count(*) FILTER (source = 'violence') AS violence_count,
    count(*) FILTER (source = 'offenders') AS offender_count,
    count(*) FILTER (source = 'alerts') AS alert_count,
    crime_count / nullif(offender_count, 0) AS crime_per_offender
FROM tagged
GROUP BY number

WITH members AS (
    SELECT alert.message_id, district, alert.arrived_at AS raised_at, case_number,
        nullif(primary_type, '') AS crime_type,
        count(*) OVER (PARTITION BY alert.message_id, primary_type) AS type_count
    FROM (SELECT *, place - unnest(range(event_count)) AS member FROM burst_alerts) alert
    JOIN (SELECT *, place AS member FROM valid_events) USING (district, member)
)
SELECT
    message_id,
    district,
    raised_at,
    count(*) AS event_count,
    list_sort(list(DISTINCT case_number)) AS case_numbers,
    any_value(crime_type ORDER BY type_count DESC, crime_type) AS top_type,
    station_name
FROM members
LEFT JOIN stations USING (district)
GROUP BY ALL

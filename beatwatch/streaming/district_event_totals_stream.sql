SELECT
    coalesce(nullif(district, ''), '000') AS district,
    count(*) AS event_count,
    min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at
FROM decoded_events
WHERE status <> 'parse_error'
GROUP BY 1

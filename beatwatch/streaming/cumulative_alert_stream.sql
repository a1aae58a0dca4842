SELECT message_id, try_cast(district AS INT) AS district, arrived_at AS raised_at,
    place AS event_count, 100 AS threshold, 'HIGH' AS severity
FROM valid_events
WHERE place > 100

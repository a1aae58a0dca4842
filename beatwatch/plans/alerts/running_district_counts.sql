SELECT message_id, district, arrived_at, place AS event_count FROM valid_events

SELECT message_id, district, arrived_at, event_count FROM trailing_counts

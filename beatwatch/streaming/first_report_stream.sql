SELECT case_number, message_id, arrived_at, district, primary_type
FROM valid_events
QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY arrived_at, message_id) = 1

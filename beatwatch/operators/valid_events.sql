-- The valid messages, each with its place in its district's order of arrival.
SELECT *, row_number() OVER (PARTITION BY district ORDER BY arrived_at, message_id) AS place
FROM decoded_events
WHERE status = 'valid'

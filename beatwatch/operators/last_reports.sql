-- The last valid message of each case, with the case's number of messages.
SELECT *, count(*) OVER (PARTITION BY case_number) AS message_count
FROM valid_events
QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY arrived_at DESC, message_id DESC) = 1

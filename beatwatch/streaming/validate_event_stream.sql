SELECT message_id, status, case_number, district FROM decoded_events

SELECT
    message_id,
    format(
        '[{}] {} - {}',
        coalesce(district, 'unknown'),
        coalesce(primary_type, 'unknown'),
        coalesce(case_number, 'None')
    ) AS line
FROM decoded_events
WHERE status <> 'parse_error'

-- Every message with its eight fields, the time of its crime and its status.
SELECT
    message_id,
    arrived_at,
    event ->> 'case_number' AS case_number,
    event ->> 'date' AS date_text,
    event ->> 'block' AS block,
    event ->> 'primary_type' AS primary_type,
    event ->> 'district' AS district,
    event ->> 'arrest' AS arrest,
    event ->> 'latitude' AS latitude,
    event ->> 'longitude' AS longitude,
    CASE
        WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d:\d\d [AP]M')
        THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p')
    END AS occurred_at,
    CASE
        WHEN event IS NULL THEN 'parse_error'
        WHEN case_number <> '' AND district <> '' THEN 'valid'
        ELSE 'missing_field'
    END AS status
FROM (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS event
    FROM crime_events
)

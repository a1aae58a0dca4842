-- Each data line with the eight declared columns, and whether its file has them all.
SELECT
    record.file_id,
    record.line_no,
    nullif(record.fields[list_position(header.fields, 'Case Number')], '') AS case_number,
    nullif(record.fields[list_position(header.fields, 'Date')], '') AS date_text,
    nullif(record.fields[list_position(header.fields, 'Block')], '') AS block,
    nullif(record.fields[list_position(header.fields, 'Primary Type')], '') AS primary_type,
    nullif(record.fields[list_position(header.fields, 'District')], '') AS district,
    nullif(record.fields[list_position(header.fields, 'Arrest')], '') AS arrest,
    nullif(record.fields[list_position(header.fields, 'Latitude')], '') AS latitude,
    nullif(record.fields[list_position(header.fields, 'Longitude')], '') AS longitude,
    CASE
        WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d:\d\d [AP]M')
        THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p')
    END AS occurred_at,
    header.fields @> [
        'Case Number', 'Date', 'Block', 'Primary Type',
        'District', 'Arrest', 'Latitude', 'Longitude'
    ] AS is_loadable
FROM export_fields record
LEFT JOIN export_fields header ON header.file_id = record.file_id AND header.line_no = 1
WHERE record.line_no > 1

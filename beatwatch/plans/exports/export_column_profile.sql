WITH headings AS (
    SELECT file_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS header_name
    FROM export_fields
    WHERE line_no = 1
)
SELECT
    file_id,
    position,
    header_name,
    replace(header_name, ' ', '_') AS column_name,
    count(*) FILTER (line_no > 1 AND fields[position] <> '') AS filled_values,
    count(*) FILTER (line_no > 1) - filled_values AS null_values
FROM headings
JOIN export_fields USING (file_id)
GROUP BY file_id, position, header_name

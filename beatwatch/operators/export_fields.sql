-- The unquoted fields of every export line that is not empty.
SELECT
    file_id,
    line_no,
    [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM cleaned_lines
WHERE line <> ''

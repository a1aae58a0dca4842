-- Export lines without NUL bytes, read as UTF-8 or else as Latin-1.
SELECT
    file_id,
    line_no,
    coalesce(as_utf8, array_to_string([chr(('0x' || byte)::INT) FOR byte IN bytes], '')) AS line,
    if(as_utf8 IS NULL, 'latin-1', 'utf-8') AS encoding,
    octet_length(raw_line) - len(bytes) AS nul_bytes
FROM (
    SELECT *, try(decode(unhex(coalesce(array_to_string(bytes, ''), '')))) AS as_utf8
    FROM (
        SELECT *,
            [byte FOR byte IN regexp_extract_all(hex(raw_line), '..') IF byte <> '00'] AS bytes
        FROM export_lines
    )
)

WITH lines AS (
    SELECT *, line_no > 1 AND line <> '' AS is_data, coalesce(names, []) AS header
    FROM cleaned_lines
    LEFT JOIN export_fields USING (file_id, line_no)
    LEFT JOIN (SELECT file_id, fields AS names FROM export_fields WHERE line_no = 1) USING (file_id)
)
SELECT
    file_id,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (line_no > 1 AND line = '') AS empty_lines,
    count(*) FILTER (nul_bytes > 0) AS nul_lines,
    count(*) FILTER (encoding = 'latin-1') AS latin1_lines,
    count(*) FILTER (is_data AND len(fields) < len(header)) AS short_lines,
    count(*) FILTER (is_data AND len(fields) > len(header)) AS long_lines,
    data_lines - count(DISTINCT line) FILTER (is_data) AS repeated_lines,
    [
        name FOR name IN [
            'Case Number', 'Date', 'Block', 'Primary Type',
            'District', 'Arrest', 'Latitude', 'Longitude'
        ] IF NOT list_contains(header, name)
    ] AS missing_columns
FROM lines
GROUP BY file_id, header

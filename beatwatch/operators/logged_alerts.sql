-- The log's documents, typed like the alerts table.
SELECT
    log_id,
    try_cast(doc ->> 'district' AS INT) AS district,
    CASE
        WHEN regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
        THEN try_cast(doc ->> 'timestamp' AS TIMESTAMP)
    END AS raised_at,
    try_cast(doc ->> 'event_count' AS INT) AS event_count,
    try_cast(doc ->> 'threshold' AS INT) AS threshold,
    doc ->> 'severity' AS severity
FROM (SELECT log_id, if(json_valid(doc), doc, NULL) AS doc FROM alert_logs)

WITH lags AS (
    SELECT primary_type, first_export::DATE - occurred_at::DATE AS days
    FROM current_incidents
    JOIN (SELECT incident_id, min(exported_at) AS first_export FROM incidents GROUP BY ALL)
        USING (incident_id)
)
SELECT
    primary_type,
    count(*) AS incident_count,
    count(days) AS dated_count,
    list(days ORDER BY days NULLS LAST)[(50 * dated_count + 99) // 100] AS median_days,
    list(days ORDER BY days NULLS LAST)[(90 * dated_count + 99) // 100] AS p90_days,
    list(days ORDER BY days NULLS LAST)[(99 * dated_count + 99) // 100] AS p99_days
FROM lags
GROUP BY primary_type

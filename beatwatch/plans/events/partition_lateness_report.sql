WITH fetches AS (
    SELECT fetched_at, max(max(arrived_at)) OVER (
        ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before
    FROM feed_messages
    GROUP BY fetched_at
), delays AS (
    SELECT *, greatest(epoch(newest_before - arrived_at), 0) AS lateness
    FROM feed_messages JOIN fetches USING (fetched_at)
)
SELECT partition_id, date_trunc('hour', arrived_at) AS hour_start, count(*) AS message_count,
    count(*) FILTER (lateness > 0) AS late_count,
    count(*) FILTER (lateness >= 60) AS late_60s_count,
    count(*) FILTER (lateness >= 300) AS late_300s_count,
    max(epoch(fetched_at - arrived_at)) AS max_lag_seconds,
    max(lateness) AS max_lateness_seconds
FROM delays
GROUP BY ALL

WITH hourly AS (
    SELECT district, date_trunc('hour', arrived_at) AS hour_start, count(*) AS event_count
    FROM valid_events
    GROUP BY ALL
), scaled AS (
    SELECT *,
        sum(event_count) OVER (PARTITION BY hour_start)
            * (SELECT count(*) FROM incidents WHERE district = hourly.district) AS expected,
        (SELECT greatest(count(*), 1) FROM incidents) AS all_crimes
    FROM hourly
)
SELECT district, hour_start, event_count, expected / all_crimes AS expected_count,
    event_count >= 5 AND event_count * all_crimes > 2 * expected AS surge
FROM scaled

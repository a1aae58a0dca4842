WITH RECURSIVE trials AS (
    SELECT district, arrived_at, window_seconds, threshold, cooldown_seconds,
        window_seconds || '/' || threshold || '/' || cooldown_seconds || '/' || district AS trial,
        if(window_seconds = 60, event_count, five_minute_count) >= threshold AS is_breach
    FROM (
        SELECT *, unnest([10, 60]) AS cooldown_seconds
        FROM (
            SELECT *, unnest([5, 20, 100]) AS threshold
            FROM (SELECT *, unnest([60, 300]) AS window_seconds FROM trailing_counts)
        )
    )
), breaches AS MATERIALIZED (
    SELECT DISTINCT trial, arrived_at, arrived_at + to_seconds(cooldown_seconds) AS muted_until
    FROM trials
    WHERE is_breach
), steps AS MATERIALIZED (
    SELECT this.trial, this.arrived_at, later.arrived_at AS next_at
    FROM breaches this
    ASOF JOIN breaches later ON later.trial = this.trial AND this.muted_until <= later.arrived_at
), chain AS (
    SELECT trial, min(arrived_at) AS arrived_at FROM breaches GROUP BY trial
    UNION ALL
    SELECT trial, next_at FROM chain JOIN steps USING (trial, arrived_at)
)
SELECT window_seconds, threshold, cooldown_seconds, district,
    count(*) FILTER (is_breach) AS breach_count,
    coalesce(max(alerts), 0) AS alert_count
FROM trials
LEFT JOIN (SELECT trial, count(*) AS alerts FROM chain GROUP BY trial) USING (trial)
GROUP BY ALL

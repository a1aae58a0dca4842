WITH RECURSIVE counted AS (
    SELECT district, occurred_at AS raised_at, incident_id,
        row_number() OVER (PARTITION BY district ORDER BY occurred_at, incident_id, exported_at)
        - count(*) OVER (
            PARTITION BY district ORDER BY occurred_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 60 SECONDS PRECEDING
        ) AS event_count
    FROM typed_incidents
    WHERE case_number <> '' AND district <> '' AND occurred_at IS NOT NULL
), breaches AS MATERIALIZED (
    SELECT * FROM counted WHERE event_count >= 5
    QUALIFY event_count = min(event_count) OVER (PARTITION BY district, raised_at)
), chain AS (
    SELECT district, min(raised_at) AS raised_at FROM breaches GROUP BY district
    UNION ALL
    SELECT district, min(breaches.raised_at)
    FROM chain JOIN breaches USING (district)
    WHERE breaches.raised_at >= chain.raised_at + INTERVAL 10 SECONDS
    GROUP BY district
)
SELECT *, 5 AS threshold, 'HIGH' AS severity FROM chain JOIN breaches USING (district, raised_at)

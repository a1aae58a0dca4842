WITH gaps AS (
    SELECT *, lag(arrived_at) OVER (PARTITION BY district ORDER BY place) AS previous_at
    FROM valid_events
), numbered AS (
    SELECT *, count(*) FILTER (arrived_at > previous_at + INTERVAL 60 SECONDS)
        OVER (PARTITION BY district ORDER BY place) AS run
    FROM gaps
)
SELECT district, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS event_count
FROM numbered
GROUP BY district, run
HAVING event_count >= 5

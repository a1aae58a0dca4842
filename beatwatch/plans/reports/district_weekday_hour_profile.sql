SELECT
    district,
    hour,
    count(*) FILTER (hour(occurred_at) = hour AND isodow(occurred_at) = 1) AS monday,
    count(*) FILTER (hour(occurred_at) = hour AND isodow(occurred_at) = 2) AS tuesday,
    count(*) FILTER (hour(occurred_at) = hour AND isodow(occurred_at) = 3) AS wednesday,
    count(*) FILTER (hour(occurred_at) = hour AND isodow(occurred_at) = 4) AS thursday,
    count(*) FILTER (hour(occurred_at) = hour AND isodow(occurred_at) = 5) AS friday,
    count(*) FILTER (hour(occurred_at) = hour AND isodow(occurred_at) = 6) AS saturday,
    count(*) FILTER (hour(occurred_at) = hour AND isodow(occurred_at) = 7) AS sunday
FROM (SELECT district, occurred_at, unnest(range(24)) AS hour FROM typed_incidents)
WHERE occurred_at IS NOT NULL
GROUP BY district, hour

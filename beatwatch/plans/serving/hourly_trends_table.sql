SELECT
    year(occurred_at) AS year,
    month(occurred_at) AS month,
    dayname(occurred_at) AS day_of_week,
    hour(occurred_at) AS hour,
    count(*) AS crime_count
FROM typed_incidents
GROUP BY ALL

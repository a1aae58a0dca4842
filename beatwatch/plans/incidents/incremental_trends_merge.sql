SELECT
    year(occurred_at) AS year,
    month(occurred_at) AS month,
    dayname(occurred_at) AS day_of_week,
    count(*) AS crime_count,
    count(*) FILTER (arrested) AS arrest_count
FROM current_incidents
GROUP BY ALL

WITH dated_violence AS (
    SELECT *, try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') AS occurred_at
    FROM violence
    WHERE regexp_full_match(date_text, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d:\d\d [AP]M')
), monthly AS (
    SELECT district, year(occurred_at) * 12 + month(occurred_at) AS month,
        sum(is_crime) AS crimes, sum(1 - is_crime) AS victims
    FROM (
        SELECT district, occurred_at, 1 AS is_crime FROM typed_incidents
        UNION ALL SELECT district, occurred_at, 0 FROM dated_violence
    )
    WHERE occurred_at IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT district, unnest((SELECT generate_series(min(month), max(month)) FROM monthly)) AS month
    FROM monthly
    WHERE district IS NOT NULL
    GROUP BY district
    HAVING sum(crimes) > 0 AND sum(victims) > 0
), series AS (
    SELECT district, coalesce(crimes, 0) AS x, coalesce(victims, 0) AS y,
        lead(y) OVER (PARTITION BY district ORDER BY month) AS next_y
    FROM calendar
    LEFT JOIN monthly USING (district, month)
)
SELECT
    district,
    count(*) AS month_count,
    round(nullif(corr(x, y), 'NaN'), 4) AS same_month_r,
    round(nullif(corr(x, next_y), 'NaN'), 4) AS next_month_r
FROM series
GROUP BY district

WITH yearly AS (
    SELECT year(occurred_at) AS year, cell_y, cell_x, count(*) AS crimes
    FROM typed_incidents
    WHERE on_map AND occurred_at IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT yearly.year + 1 AS year, cell_y, cell_x,
        row_number() OVER (PARTITION BY yearly.year ORDER BY crimes DESC, cell_y, cell_x) AS place,
        count(*) OVER (PARTITION BY yearly.year) AS cells
    FROM yearly
)
SELECT
    year,
    top_percent,
    count(*) AS cell_count,
    coalesce(sum(crimes), 0)::BIGINT AS hit_count,
    crime_count,
    hit_count / crime_count * 100 AS hit_rate
FROM (SELECT *, unnest([1, 5, 10]) AS top_percent FROM ranked)
LEFT JOIN yearly USING (year, cell_y, cell_x)
JOIN (SELECT year, sum(crimes)::BIGINT AS crime_count FROM yearly GROUP BY year) USING (year)
WHERE place <= ceil(cells * top_percent / 100)
GROUP BY year, top_percent, crime_count

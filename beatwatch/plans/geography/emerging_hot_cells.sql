WITH points AS (
    SELECT *, max(year(occurred_at)) OVER () AS year FROM typed_incidents WHERE on_map
), cells AS (
    SELECT cell_y, cell_x, year,
        count(*) FILTER (year(occurred_at) = year) AS crime_count,
        count(*) FILTER (year(occurred_at) = year - 1) AS previous_count,
        crime_count - previous_count AS increase
    FROM points
    GROUP BY cell_y, cell_x, year
)
SELECT row_number() OVER (ORDER BY increase DESC, cell_y, cell_x) AS position, *
FROM cells
WHERE increase > 0
QUALIFY position <= 100

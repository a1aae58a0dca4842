WITH cells AS (
    SELECT cell_y, cell_x, count(*) AS crime_count, count(*) FILTER (arrested) AS arrest_count,
        any_value(primary_type ORDER BY type_count DESC, primary_type) AS top_type
    FROM (
        SELECT *, count(*) OVER (PARTITION BY cell_y, cell_x, primary_type) AS type_count
        FROM typed_incidents
        WHERE on_map
    )
    GROUP BY ALL
)
SELECT cell.cell_y, cell.cell_x, cell.crime_count, cell.arrest_count,
    sum(near.crime_count)::BIGINT AS neighborhood_count, cell.top_type
FROM cells cell
JOIN cells near
    ON near.cell_y BETWEEN cell.cell_y - 1 AND cell.cell_y + 1
    AND near.cell_x BETWEEN cell.cell_x - 1 AND cell.cell_x + 1
GROUP BY ALL

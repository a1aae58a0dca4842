WITH RECURSIVE hot AS MATERIALIZED (
    SELECT cell_y, cell_x, row_number() OVER (ORDER BY cell_y, cell_x) AS cell,
        count(*) AS crimes, sum(lat) AS lat, sum(lon) AS lon
    FROM typed_incidents
    WHERE on_map
    GROUP BY cell_y, cell_x
    QUALIFY crimes * count(*) OVER () >= 2 * sum(crimes) OVER ()
), touching AS MATERIALIZED (
    SELECT hot.cell, near.cell AS other
    FROM hot
    JOIN hot near
        ON near.cell_y BETWEEN hot.cell_y - 1 AND hot.cell_y + 1
        AND near.cell_x BETWEEN hot.cell_x - 1 AND hot.cell_x + 1
), reached AS (
    SELECT cell AS origin, cell FROM touching GROUP BY cell HAVING cell = min(other)
    UNION
    SELECT origin, other FROM reached JOIN touching USING (cell) WHERE other > origin
)
SELECT
    arg_min(cell_y, cell) AS cell_y,
    arg_min(cell_x, cell) AS cell_x,
    count(*) AS cell_count,
    sum(crimes)::BIGINT AS crime_count,
    sum(lat) / crime_count AS latitude,
    sum(lon) / crime_count AS longitude
FROM hot
JOIN (SELECT cell, min(origin) AS first_cell FROM reached GROUP BY cell) USING (cell)
GROUP BY first_cell

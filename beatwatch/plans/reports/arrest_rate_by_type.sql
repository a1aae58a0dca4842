SELECT label AS primary_type, total AS total_crimes, arrests AS total_arrests, arrest_rate
FROM crime_totals
WHERE dimension = 'type'

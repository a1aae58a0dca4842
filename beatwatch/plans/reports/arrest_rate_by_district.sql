SELECT label AS district, total AS total_crimes, arrests AS total_arrests, arrest_rate
FROM crime_totals
WHERE dimension = 'district'

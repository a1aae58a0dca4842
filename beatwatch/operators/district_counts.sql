-- Each named district of the incidents with its rows in every source.
SELECT
    label AS district,
    total AS crime_count,
    arrests AS arrest_count,
    arrest_rate AS rounded_rate,
    (SELECT count(*) FROM violence WHERE violence.district = label) AS violence_count,
    (SELECT count(*) FROM offenders WHERE offenders.district = label) AS offender_count
FROM crime_totals
WHERE dimension = 'district' AND label IS NOT NULL

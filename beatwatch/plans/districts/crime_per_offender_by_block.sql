SELECT
    block,
    coalesce(crimes, 0) AS crime_count,
    coalesce(victims, 0) AS violence_count,
    coalesce(registered, 0) AS offender_count,
    crime_count / registered AS crime_per_offender
FROM (SELECT block, count(*) AS crimes FROM incidents GROUP BY block)
FULL JOIN (SELECT block, count(*) AS victims FROM violence GROUP BY block) USING (block)
FULL JOIN (SELECT block, count(*) AS registered FROM offenders GROUP BY block) USING (block)
WHERE block IS NOT NULL

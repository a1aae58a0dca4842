SELECT
    district,
    count(*) AS incident_count,
    count(*) FILTER (arrested AND booked) AS flagged_and_booked,
    count(*) FILTER (arrested AND NOT booked) AS flagged_only,
    count(*) FILTER (NOT arrested AND booked) AS booked_only,
    count(*) FILTER (NOT arrested AND NOT booked) AS neither
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM arrests WHERE case_number = crime.case_number AND case_number <> ''
    ) AS booked
    FROM current_incidents crime
)
GROUP BY district

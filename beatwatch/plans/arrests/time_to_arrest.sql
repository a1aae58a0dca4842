WITH bookings AS (
    SELECT *, try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') AS occurred_at
    FROM arrests
    WHERE regexp_full_match(date_text, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):\d\d:\d\d [AP]M')
        AND case_number <> ''
), waits AS (
    SELECT primary_type, date_diff('second', crime.occurred_at, bookings.occurred_at) AS seconds
    FROM current_incidents crime
    ASOF LEFT JOIN bookings
        ON bookings.case_number = crime.case_number AND crime.occurred_at <= bookings.occurred_at
    WHERE crime.occurred_at IS NOT NULL
)
SELECT
    primary_type,
    count(*) AS incident_count,
    count(seconds) AS booked_count,
    list(seconds ORDER BY seconds NULLS LAST)[(booked_count + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds NULLS LAST)[(9 * booked_count + 9) // 10] AS p90_seconds
FROM waits
GROUP BY primary_type

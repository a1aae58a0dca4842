WITH daily AS (
    SELECT district, occurred_at::DATE AS crime_day, count(*) AS crime_count
    FROM typed_incidents
    WHERE district IS NOT NULL AND occurred_at IS NOT NULL
    GROUP BY ALL
), baselines AS (
    SELECT this.district, this.crime_day, this.crime_count, coalesce(past.crime_count, 0) AS past
    FROM (SELECT *, crime_day - unnest(range(1, 29))::INT AS past_day FROM daily) this
    LEFT JOIN daily past ON past.district = this.district AND past.crime_day = past_day
    WHERE this.crime_day >= (SELECT min(crime_day) + 28 FROM daily) AND this.crime_count >= 5
)
SELECT
    district,
    crime_day,
    crime_count,
    avg(past) AS baseline_mean,
    stddev_pop(past) AS baseline_stddev,
    (crime_count - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM baselines
GROUP BY district, crime_day, crime_count
HAVING sum(crime_count - past) > 0
    AND sum(crime_count - past) * sum(crime_count - past)
        > 9 * (28 * sum(past * past) - sum(past) * sum(past))

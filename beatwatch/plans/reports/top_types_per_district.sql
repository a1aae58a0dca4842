SELECT
    district,
    row_number() OVER (
        PARTITION BY district ORDER BY crime_count DESC, primary_type NULLS FIRST
    ) AS position,
    primary_type,
    crime_count,
    crime_count / sum(crime_count) OVER (PARTITION BY district) AS district_share,
    district_share / (
        sum(crime_count) OVER (PARTITION BY primary_type) / sum(crime_count) OVER ()
    ) AS concentration
FROM (SELECT district, primary_type, count(*) AS crime_count FROM incidents GROUP BY ALL)
QUALIFY position <= 10

WITH measures AS (
    SELECT unnest(
        ['arrest_count', 'arrest_rate', 'crime_count', 'offender_count', 'violence_count']
    ) AS measure
), measured AS (
    UNPIVOT (SELECT *, arrest_count / crime_count * 100 AS arrest_rate FROM district_counts)
    ON arrest_count, arrest_rate, crime_count, offender_count, violence_count
    INTO NAME measure VALUE value
), ranked AS (
    SELECT *, avg(place) OVER (PARTITION BY measure, value) AS rank
    FROM measures
    LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value) AS place FROM measured
    ) USING (measure)
)
SELECT
    x.measure AS measure_x,
    y.measure AS measure_y,
    count(x.district) AS district_count,
    round(nullif(corr(x.value, y.value), 'NaN'), 4) AS pearson_r,
    round(nullif(corr(x.rank, y.rank), 'NaN'), 4) AS spearman_r
FROM ranked x
JOIN ranked y ON x.district IS NOT DISTINCT FROM y.district AND x.measure < y.measure
GROUP BY ALL

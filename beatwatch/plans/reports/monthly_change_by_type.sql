WITH months AS (
    SELECT primary_type, date_trunc('month', occurred_at)::DATE AS month_start, count(*) AS crimes
    FROM typed_incidents
    WHERE occurred_at IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT this.*, past.crimes AS past,
        date_diff('month', past.month_start, this.month_start) AS ago
    FROM months this
    JOIN months past ON past.primary_type IS NOT DISTINCT FROM this.primary_type
)
SELECT
    primary_type,
    month_start,
    crimes AS crime_count,
    sum(if(ago = 1, past, 0))::BIGINT AS previous_month_count,
    sum(if(ago = 12, past, 0))::BIGINT AS previous_year_count,
    sum(if(ago BETWEEN 0 AND 11, past, 0))::BIGINT AS rolling_year_count,
    (crimes - previous_year_count) / nullif(previous_year_count, 0) * 100 AS yearly_change_pct
FROM pairs
GROUP BY primary_type, month_start, crimes

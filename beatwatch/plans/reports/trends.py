"""Crime trends over time. Rows with a missing or unparseable date are dropped.

Window functions run over monthly or daily aggregates, so their input size depends on the date
range rather than the number of incidents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwatch.functions.fields import WEEKDAYS
from beatwatch.functions.measures import to_wide_decimal, percentage
from beatwatch.operators.incidents import daily_counts, parse_occurred_at
from beatwatch.sources.tables import Source, read_table
from beatwatch.workspace import checkpoint


def monthly_change_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly counts per type with the prior month, prior year and rolling 12-month total."""
    month = F.trunc("occurred_at", "month").alias("month_start")
    incidents_df = parse_occurred_at(read_table(spark, source, "incidents"))
    counts_df = incidents_df.groupBy("primary_type", month).agg(
        F.count("*").alias("crime_count")
    )
    # Range frames use the month index, so months with no incidents need no gap filling.
    month_index = F.expr("year(month_start) * 12 + month(month_start)")
    month_window = Window.partitionBy("primary_type").orderBy(month_index)

    def sum_counts_between(start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("crime_count").over(
                month_window.rangeBetween(start_offset, end_offset)
            )
        )

    comparison_df = counts_df.withColumns(
        dict(
            previous_month_count=sum_counts_between(-1, -1),
            previous_year_count=sum_counts_between(-12, -12),
            rolling_year_count=sum_counts_between(-11, 0),
        )
    )
    yoy_change = percentage(
        F.expr("crime_count - previous_year_count"), "previous_year_count"
    )
    return comparison_df.withColumn("yearly_change_pct", yoy_change)


def district_weekday_hour_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each district's hourly crime counts by weekday, for shift planning."""
    incidents_df = parse_occurred_at(read_table(spark, source, "incidents"))
    time_columns = F.expr("hour(occurred_at) AS crime_hour"), F.expr(
        "weekday(occurred_at) AS weekday"
    )
    counts_df = incidents_df.groupBy("district", *time_columns).count()
    weekday_aggs = (
        F.expr(
            f"sum(if(crime_hour = hour AND weekday = {index}, count, 0)) AS {day.lower()}"
        )
        for index, day in enumerate(WEEKDAYS)
    )
    all_hours_df = counts_df.withColumn("hour", F.expr("explode(sequence(0, 23))"))
    return all_hours_df.groupBy("district", "hour").agg(*weekday_aggs)


def daily_district_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    baseline_days: int = 28,
    deviations: int = 3,
    min_count: int = 5,
) -> DataFrame:
    """Detect spikes in each district's daily count relative to the preceding `baseline_days` days.

    A day is anomalous if it has at least `min_count` crimes and is more than `deviations` standard
    deviations above the baseline mean. The comparison is scaled by `baseline_days` to use exact
    integer arithmetic, so rounding errors cannot flag a day that is exactly at the threshold.
    """
    daily_df = checkpoint(daily_counts(read_table(spark, source, "incidents")))
    first_eligible_date = daily_df.agg(
        F.date_add(F.min("crime_day"), baseline_days)
    ).scalar()
    day_window = Window.partitionBy("district").orderBy(F.unix_date("crime_day"))
    baseline_window = day_window.rangeBetween(-baseline_days, -1)
    decimal_count = to_wide_decimal("crime_count")
    rolling_sums_df = daily_df.withColumns(
        dict(
            total=to_wide_decimal(
                F.zeroifnull(F.sum("crime_count").over(baseline_window))
            ),
            squares=F.zeroifnull(
                F.sum(decimal_count * decimal_count).over(baseline_window)
            ),
        )
    )
    scaled_df = rolling_sums_df.withColumns(
        dict(
            excess=to_wide_decimal(F.expr(f"{baseline_days} * crime_count - total")),
            variance=F.expr(f"{baseline_days} * squares - total * total"),
        )
    )
    return (
        scaled_df.filter(F.col("crime_day") >= first_eligible_date)
        .filter(f"crime_count >= {min_count}")
        .filter(f"excess > 0 AND excess * excess > {deviations**2} * variance")
        .selectExpr(
            "district",
            "crime_day",
            "crime_count",
            f"double(total) / {baseline_days} AS baseline_mean",
            f"sqrt(variance) / {baseline_days} AS baseline_stddev",
            "try_divide(double(excess), sqrt(variance)) AS z_score",
        )
    )

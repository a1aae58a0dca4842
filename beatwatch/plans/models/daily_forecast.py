"""Forecast daily crime counts per district over a four-week horizon.

The model is multiplicative: recent district level * weekday factor * seasonal factor. Each
component is shrunk towards a prior when counts are low, so the model works as well for a district
with one crime a week as for one with thousands a day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.operators.incidents import daily_counts
from beatwatch.sources.tables import Source, read_table
from beatwatch.workspace import checkpoint

HORIZON_DAYS = 28
# Use exactly 52 weeks to keep weekdays aligned across years.
YEAR_DAYS = 364
# Prior strength: the crime count at which an estimate and its prior have equal weight.
PRIOR_CRIMES = 250
OUTLIER_FACTOR = 10


def district_daily_forecast(
    spark: SparkSession,
    source: Source,
    *,
    level_days: int = YEAR_DAYS,
    one_off_factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Backtest the model on the last four weeks and return forecast and actual counts.

    The prior for a district's level is estimated from its last `level_days` days. Training counts
    above `one_off_factor` times the mean of the surrounding days are replaced with that mean.
    """
    daily_df = checkpoint(daily_counts(read_table(spark, source, "incidents")))
    last_date = daily_df.agg(F.max("crime_day")).first()[0] or date.today()
    start_date = last_date - timedelta(days=HORIZON_DAYS - 1)
    forecast_df = forecast_daily_counts(
        daily_df, start_date, level_days, one_off_factor
    )
    return forecast_df.join(daily_df, ["district", "crime_day"], "left").selectExpr(
        "district", "crime_day", "coalesce(crime_count, 0) AS actual_count", "forecast"
    )


def forecast_daily_counts(
    daily_df: DataFrame,
    start_date: date,
    level_days: int = YEAR_DAYS,
    one_off_factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Return a `forecast` per district and `crime_day` for the four weeks from `start_date`.

    The model is fitted only on counts from before `start_date`.
    """
    history_df = checkpoint(_history(daily_df, start_date, one_off_factor))
    districts_df = daily_df.select("district").distinct()
    components_df = (
        districts_df.withColumn(
            "day", F.expr(f"explode(sequence(0, {HORIZON_DAYS - 1}))")
        )
        .selectExpr("*", "day % 7 AS weekday", "day div 7 AS week")
        .join(_estimate_levels(history_df, level_days), "district", "left")
        .join(_estimate_weekday_factors(history_df), ["district", "weekday"], "left")
        .join(_estimate_seasonal_factors(history_df), "week", "left")
    )
    return components_df.selectExpr(
        "district",
        f"date_add(DATE '{start_date}', day) AS crime_day",
        "coalesce(level * weekday_factor * coalesce(season_factor, 1), 0D) AS forecast",
    )


def _history(daily_df: DataFrame, start_date: date, one_off_factor: float) -> DataFrame:
    """Return historical `crimes` by `day` offset, where -1 is the day before `start_date`.

    Outliers, such as a backlog recorded under a single date, are replaced with the mean of the
    surrounding days.
    """
    past_df = daily_df.withColumn(
        "day", F.date_diff("crime_day", F.lit(start_date))
    ).filter("day < 0")
    window_sql = "OVER (PARTITION BY district ORDER BY day RANGE BETWEEN 14 PRECEDING AND 14 FOLLOWING)"
    local_mean_sql = f"try_divide(sum(crime_count) {window_sql} - crime_count, count(*) {window_sql} - 1)"
    return past_df.withColumn(
        "ordinary", F.expr(f"coalesce({local_mean_sql}, 1)")
    ).select(
        "district",
        "day",
        F.expr(
            f"if(crime_count > {one_off_factor} * ordinary, ordinary, crime_count) AS crimes"
        ),
        past_df.agg(-F.min("day")).scalar().alias("known_days"),
    )


def _estimate_levels(history_df: DataFrame, level_days: int) -> DataFrame:
    """Estimate daily rates from the last four weeks, using each district's yearly share as a prior."""
    lookback_df = history_df.filter(f"day >= {-level_days}")
    totals_df = lookback_df.groupBy("district", "known_days").agg(
        F.expr(f"sum(if(day >= {-HORIZON_DAYS}, crimes, 0)) AS recent"),
        F.expr("sum(crimes) AS yearly"),
    )
    recent_share = totals_df.agg(F.sum("recent") / F.sum("yearly")).scalar()
    level_sql = f"expected * {_smoothed_ratio_sql('recent', 'expected')} / least(known_days, {HORIZON_DAYS})"
    expected_df = totals_df.withColumn("expected", F.col("yearly") * recent_share)
    return expected_df.selectExpr("district", f"{level_sql} AS level")


def _estimate_weekday_factors(history_df: DataFrame) -> DataFrame:
    """Estimate district weekday factors from complete weeks, shrunk towards the citywide factors."""
    weekday_filter_sql = (
        "pmod(day, 7) = weekday AND -day <= known_days - known_days % 7"
    )
    city_totals_sql = (
        f"sum({name}) OVER (PARTITION BY weekday)" for name in ("crimes", "even_share")
    )
    district_factor_sql = _smoothed_ratio_sql(
        "crimes", "even_share", leaning_on="city_factor"
    )
    return (
        history_df.withColumn("weekday", F.expr("explode(sequence(0, 6))"))
        .groupBy("district", "weekday")
        .agg(F.expr(f"sum(if({weekday_filter_sql}, crimes, 0)) AS crimes"))
        .selectExpr("*", "avg(crimes) OVER (PARTITION BY district) AS even_share")
        .selectExpr("*", f"{_smoothed_ratio_sql(*city_totals_sql)} AS city_factor")
        .selectExpr("district", "weekday", f"{district_factor_sql} AS weekday_factor")
    )


def _estimate_seasonal_factors(history_df: DataFrame) -> DataFrame:
    """Estimate each forecast week's seasonal factor as the median ratio across previous years.

    Each ratio compares that week with the mean of the four weeks before that year's start date.
    """
    anniversary_offset_sql = f"pmod(day + {HORIZON_DAYS}, {YEAR_DAYS}) - {HORIZON_DAYS}"
    horizon_weeks = HORIZON_DAYS // 7
    week_total_sql = "sum(if(floor(shift / 7) = week, crimes, 0))"
    baseline_mean_sql = f"sum(if(shift < 0, crimes, 0)) / {horizon_weeks}"
    return (
        history_df.withColumn("shift", F.expr(anniversary_offset_sql))
        .filter(f"shift < {HORIZON_DAYS}")
        .filter(f"shift - day BETWEEN {YEAR_DAYS} AND known_days - {HORIZON_DAYS}")
        .withColumn("week", F.expr(f"explode(sequence(0L, {horizon_weeks - 1}))"))
        .groupBy("week", F.expr("day - shift AS anniversary"))
        .agg(
            F.expr(_smoothed_ratio_sql(week_total_sql, baseline_mean_sql)).alias(
                "that_year"
            )
        )
        .groupBy("week")
        .agg(F.median("that_year").alias("season_factor"))
    )


def _smoothed_ratio_sql(observed: str, expected: str, leaning_on: str = "1") -> str:
    """Build SQL for a ratio of counts, shrunk towards the prior `leaning_on` when counts are low."""
    return (
        f"({observed} + {PRIOR_CRIMES} * {leaning_on}) / ({expected} + {PRIOR_CRIMES})"
    )

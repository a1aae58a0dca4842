"""Shared incident transformations and aggregations used by many jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwatch.functions.fields import calendar_parts, parse_crime_time, is_arrest
from beatwatch.functions.measures import arrest_rate
from beatwatch.operators.frames import get_latest_per_key, with_columns_no_pushdown


def current_incidents(incidents: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `incident_id` and `columns` from the latest export of each incident."""
    versions = incidents.select("incident_id", "exported_at", *columns)
    return get_latest_per_key(versions, ["incident_id"], ["exported_at"]).drop(
        "exported_at"
    )


def parse_occurred_at(df: DataFrame, date_col: str = "date_text") -> DataFrame:
    """Replace `date_col` with an `occurred_at` timestamp, dropping rows that fail to parse."""
    parsed = with_columns_no_pushdown(df, occurred_at=parse_crime_time(date_col))
    return parsed.filter("occurred_at IS NOT NULL").drop(date_col)


def crime_totals(incidents: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `total_crimes`, `total_arrests` and `arrest_rate` per key, including null keys."""
    counts = F.count("*").alias("total_crimes"), F.count_if(is_arrest()).alias(
        "total_arrests"
    )
    return (
        incidents.groupBy(*keys).agg(*counts).withColumn("arrest_rate", arrest_rate())
    )


def roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up existing totals to a coarser grain without rescanning the incidents."""
    sums = [
        F.expr(f"coalesce(sum({c}), 0) AS {c}")
        for c in ("total_crimes", "total_arrests")
    ]
    return totals.groupBy(*keys).agg(*sums).withColumn("arrest_rate", arrest_rate())


def arrest_rates_by_type(incidents: DataFrame) -> DataFrame:
    """Build the rows of the `arrest_rates` serving table."""
    return crime_totals(incidents, F.col("primary_type").alias("crime_type"))


def calendar_trends(incidents: DataFrame, *, hourly: bool = False) -> DataFrame:
    """Build the rows of the `crime_trends` serving table.

    Incidents with unparseable dates are counted in one row whose calendar columns are all null.
    """
    parts = calendar_parts("occurred_at") | (
        dict(hour=F.hour("occurred_at")) if hourly else {}
    )
    timestamps = incidents.select(parse_crime_time().alias("occurred_at"))
    return (
        timestamps.withColumns(parts)
        .groupBy(*parts)
        .agg(F.count("*").alias("crime_count"))
    )


def daily_counts(incidents: DataFrame) -> DataFrame:
    """Compute `crime_count` per non-null `district` and `crime_day`, omitting zero-count days."""
    day = F.to_date("occurred_at").alias("crime_day")
    valid_incidents = parse_occurred_at(incidents.filter("district IS NOT NULL"))
    return valid_incidents.groupBy("district", day).agg(
        F.count("*").alias("crime_count")
    )

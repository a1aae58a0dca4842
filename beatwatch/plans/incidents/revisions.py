"""Measure historical incident revisions and reporting lag.

Incidents arrive late and are revised in subsequent exports, so the latest weeks of any trend or
arrest rate are provisional. These jobs indicate how much those figures are likely to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.functions.fields import parse_crime_time, is_arrest
from beatwatch.operators.frames import get_latest_per_key
from beatwatch.operators.quantiles import exact_percentiles
from beatwatch.sources.tables import Source, read_table


def incident_revision_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count changes between the first and latest versions of incidents, by original crime type."""
    conditions = dict(
        incident_count="true",
        revised_count="exported_at > original.exported_at",
        retyped_count="primary_type IS DISTINCT FROM original.primary_type",
        redated_count="date_text IS DISTINCT FROM original.date_text",
        arrests_added="arrested AND NOT original.arrested",
        arrests_withdrawn="original.arrested AND NOT arrested",
    )
    count_exprs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    return (
        _read_latest_with_original(spark, source)
        .groupBy("original.primary_type")
        .agg(*count_exprs)
    )


def reporting_lag_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute percentiles of the lag in days from occurrence to first export, by crime type.

    The percentiles are exact. `dated_count` is the number of incidents used to compute them.
    """
    lag_days = F.date_diff("original.exported_at", parse_crime_time()).alias("days")
    lags = _read_latest_with_original(spark, source).select("primary_type", lag_days)
    percentiles = dict(median_days=50, p90_days=90, p99_days=99)
    summary = exact_percentiles(lags, "primary_type", "days", **percentiles)
    return summary.withColumnsRenamed(
        dict(row_count="incident_count", value_count="dated_count")
    )


def _read_latest_with_original(spark: SparkSession, source: Source) -> DataFrame:
    """Return each incident's latest version, with its first version in the `original` struct."""
    incidents = read_table(spark, source, "incidents").withColumn(
        "arrested", is_arrest()
    )
    tracked_columns = ("exported_at", "primary_type", "date_text", "arrested")
    versions = incidents.select("incident_id", *tracked_columns)
    return get_latest_per_key(
        versions,
        ["incident_id"],
        ["exported_at"],
        original=F.min(F.struct(*tracked_columns)),
    )

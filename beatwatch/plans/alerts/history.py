"""Aggregations over the full alert history. Stored alerts are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.operators.sessions import sessionize
from beatwatch.sources.tables import Source, read_table


def alert_history_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count alerts by district and hour of day, with the peak event count and latest alert time."""
    alerts = read_table(spark, source, "stored_alerts")
    return alerts.groupBy("district", F.hour("raised_at").alias("hour")).agg(
        F.count("*").alias("alert_count"),
        F.count_distinct(F.to_date("raised_at")).alias("active_days"),
        F.max("event_count").alias("peak_event_count"),
        F.max("raised_at").alias("last_raised_at"),
    )


def alert_episodes(
    spark: SparkSession, source: Source, *, gap_seconds: float = 60
) -> DataFrame:
    """Sessionize alerts into one episode per sustained burst.

    An episode ends when a district has no alerts for more than `gap_seconds`.
    """
    alerts = read_table(spark, source, "stored_alerts").dropna(
        subset=["district", "raised_at"]
    )
    alert_metrics = alerts.selectExpr(
        "district",
        "raised_at",
        "struct(raised_at, alert_id) AS first_alert",
        "1 AS alert_count",
        "event_count AS peak_event_count",
    )
    aggs = dict(first_alert=F.min, alert_count=F.sum, peak_event_count=F.max)
    return sessionize(
        alert_metrics, ["district"], "raised_at", gap_seconds, **aggs
    ).selectExpr(
        "district",
        "started_at",
        "ended_at",
        "first_alert.alert_id AS first_alert_id",
        "alert_count",
        "peak_event_count",
    )

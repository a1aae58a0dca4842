"""Detect near repeats: crimes of the same type close in space and time, often part of a series.

Incidents are deduplicated to their latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.operators.components import connected_components
from beatwatch.operators.incidents import current_incidents, parse_occurred_at
from beatwatch.operators.places import COORDINATE_COLUMNS, filter_valid_locations
from beatwatch.operators.proximity import (
    ProximityThreshold,
    find_predecessor_groups,
    to_search_points,
)
from beatwatch.sources.tables import Source, read_table

_LATEST_ID = "max(latest).incident_id"


def near_repeat_incidents(
    spark: SparkSession,
    source: Source,
    *,
    reach: ProximityThreshold = ProximityThreshold(),
) -> DataFrame:
    """Find incidents that follow another of the same type within `reach` (default 200 m, 24 h)."""
    predecessor_groups = find_predecessor_groups(
        _read_search_points(spark, source), reach
    )
    return predecessor_groups.groupBy("incident_id", "primary_type").agg(
        F.sum("predecessors").alias("predecessor_count"),
        F.expr(_LATEST_ID).alias("latest_predecessor_id"),
    )


def near_repeat_series(
    spark: SparkSession,
    source: Source,
    *,
    reach: ProximityThreshold = ProximityThreshold(),
) -> DataFrame:
    """Group connected near repeats into series, each identified by its lowest incident id.

    An incident's predecessors in the same `patch` are near repeats of each other, so they are
    already connected. One edge to the latest in each patch is enough and keeps the graph sparse.
    """
    points = _read_search_points(spark, source)
    grouped_by_patch = find_predecessor_groups(points, reach).groupBy(
        "incident_id", "patch"
    )
    edges = grouped_by_patch.agg(F.expr(_LATEST_ID).alias("target"))
    components = connected_components(edges.withColumnRenamed("incident_id", "source"))
    return (
        points.join(components.withColumnRenamed("node", "incident_id"), "incident_id")
        .groupBy("component", "primary_type")
        .agg(
            F.min("incident_id").alias("series_id"),
            F.count("*").alias("incident_count"),
            F.timestamp_seconds(F.min("second")).alias("started_at"),
            F.timestamp_seconds(F.max("second")).alias("ended_at"),
        )
        .select("series_id", "primary_type", "incident_count", "started_at", "ended_at")
    )


def _read_search_points(spark: SparkSession, source: Source) -> DataFrame:
    incidents = read_table(spark, source, "incidents")
    latest = current_incidents(
        incidents, "primary_type", "date_text", *COORDINATE_COLUMNS
    )
    return to_search_points(
        parse_occurred_at(
            filter_valid_locations(latest.filter("primary_type IS NOT NULL"))
        )
    )

"""Nearest-neighbour labelling of geographic points, for both dense and sparse labelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwatch.operators.frames import union_by_name
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.places import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    explode_neighbour_cells,
)
from beatwatch.workspace import checkpoint

RADIUS_GROWTH_FACTOR = 8
# Search radii in degrees, from about 27 m up to one that covers the whole globe.
RADII = tuple(2.0**-12 * RADIUS_GROWTH_FACTOR**step for step in range(8))


def assign_nearest_labels(
    points: DataFrame, labelled: DataFrame, label: str, bins_per_radius: int = 8
) -> DataFrame:
    """Assign each distinct location in `points` the `label` of its nearest labelled point.

    The search radius expands until a match is found. At each radius, labelled points are grouped
    into square bins of width `radius / bins_per_radius`, and those sharing a bin and label are
    replaced by their midpoint. This bounds the work per point and only affects the ranking of
    nearly equidistant neighbours. Ties go to the more frequent label. The label is null only if
    there are no labelled points.
    """
    unmatched = points.select(*COORDINATE_COLUMNS).distinct()
    matched = []
    for radius in RADII:
        bin_width = radius / bins_per_radius
        results = checkpoint(
            _search_within_radius(unmatched, labelled, label, radius, bin_width)
        )
        unmatched = results.filter(F.isnull(label))
        matched.append(results.filter(F.isnotnull(label)))
        if unmatched.isEmpty():
            break
    return union_by_name([*matched, unmatched])


def _search_within_radius(
    points: DataFrame, labelled: DataFrame, label: str, radius: float, bin_width: float
) -> DataFrame:
    """Label each point from its nearest labelled neighbour within `radius`, or null if none."""
    cell = [
        f"floor({axis} / {radius!r}D) AS {name}"
        for axis, name in zip(COORDINATE_COLUMNS, CELL_COLUMNS)
    ]
    bin_keys = [
        F.expr(f"floor({axis} / {bin_width!r}D)") for axis in COORDINATE_COLUMNS
    ]
    probes = explode_neighbour_cells(points.selectExpr(*COORDINATE_COLUMNS, *cell))
    probed_cells = probes.select(*CELL_COLUMNS).distinct()
    nearby = join_lookup(
        labelled.selectExpr("*", *cell), probed_cells, CELL_COLUMNS, "left_semi"
    )
    midpoints = nearby.groupBy(*CELL_COLUMNS, label, *bin_keys).agg(
        F.expr("(min(latitude) + max(latitude)) / 2 AS north"),
        F.expr("(min(longitude) + max(longitude)) / 2 AS east"),
        F.expr("count(*) AS votes"),
    )
    midpoints = midpoints.select(*CELL_COLUMNS, label, "north", "east", "votes")
    candidates = join_lookup(probes, midpoints, CELL_COLUMNS, "left").withColumn(
        "distance", F.expr("hypot(latitude - north, longitude - east)")
    )
    nearest = f"min_by({label}, (distance, -votes, {label})) FILTER (WHERE distance <= {radius!r}D)"
    return candidates.groupBy(*COORDINATE_COLUMNS).agg(F.expr(nearest).alias(label))

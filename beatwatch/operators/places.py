"""Coordinate parsing and validation, grid cell assignment, and nearest-site lookup."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwatch.operators.frames import with_columns_no_pushdown

COORDINATE_COLUMNS = ("latitude", "longitude")
CELL_COLUMNS = ("cell_y", "cell_x")
CELLS_PER_DEGREE = 500

# Predicates on numeric coordinates. Spark sorts NaN above infinity, so the range checks exclude it.
HAS_COORDINATES = "abs(latitude) < double('inf') AND abs(longitude) < double('inf')"
AT_ORIGIN = "latitude = 0 AND longitude = 0"
IS_VALID_LOCATION = (
    f"abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT ({AT_ORIGIN})"
)

# Inline the distance expressions for up to this many sites so Spark can use code generation.
MAX_INLINED_SITES = 32


def parse_coordinates(df: DataFrame) -> DataFrame:
    """Cast `latitude` and `longitude` from string to double. Unparseable values become null."""
    return with_columns_no_pushdown(
        df,
        **{name: F.expr(f"try_cast({name} AS double)") for name in COORDINATE_COLUMNS},
    )


def filter_finite_points(df: DataFrame) -> DataFrame:
    """Parse coordinates and keep rows where both are finite, without validating their range."""
    return parse_coordinates(df).filter(HAS_COORDINATES)


def filter_valid_locations(df: DataFrame) -> DataFrame:
    """Parse coordinates and keep rows where both are in range, excluding the (0, 0) placeholder."""
    return parse_coordinates(df).filter(IS_VALID_LOCATION)


def with_cell(points: DataFrame) -> DataFrame:
    """Add the grid cell indexes `cell_y` and `cell_x`. A cell spans about 220 m south to north."""
    return points.selectExpr(
        "*",
        f"int(floor(latitude * {CELLS_PER_DEGREE})) AS cell_y",
        f"int(floor(longitude * {CELLS_PER_DEGREE})) AS cell_x",
    )


def explode_neighbour_cells(df: DataFrame) -> DataFrame:
    """Explode each row into its own cell, flagged by `is_home`, and the eight adjacent cells."""
    offsets = ", ".join(f"({dy}, {dx})" for dy in (-1, 0, 1) for dx in (-1, 0, 1))
    return df.selectExpr("*", f"inline(array({offsets})) AS (dy, dx)").selectExpr(
        "* EXCEPT (cell_y, cell_x, dy, dx)",
        "cell_y + dy AS cell_y",
        "cell_x + dx AS cell_x",
        "dy = 0 AND dx = 0 AS is_home",
    )


def site_array(sites: Sequence[Sequence[float]]) -> Column:
    """Return the site coordinates as a constant `array<array<double>>` column."""
    return F.from_json(
        F.lit(json.dumps([list(site) for site in sites])), "array<array<double>>"
    )


def squared_distances(
    sites: Sequence[Sequence[float]], axes: Sequence[str] = COORDINATE_COLUMNS
) -> Column:
    """Return an array of squared Euclidean distances from the point in `axes` to each site."""
    if 0 < len(sites) <= MAX_INLINED_SITES:
        deltas = [
            [f"({axis} - {float(v)!r}D)" for axis, v in zip(axes, site)]
            for site in sites
        ]
        sums = (" + ".join(f"{d} * {d}" for d in site_deltas) for site_deltas in deltas)
        return F.expr(f"array({', '.join(sums)})")

    def squared_distance(site: Column) -> Column:
        deltas = [F.col(axis) - site[index] for index, axis in enumerate(axes)]
        return sum((d * d for d in deltas), F.lit(0.0))

    return F.transform(site_array(sites), squared_distance)


def with_nearest(
    points: DataFrame,
    squares: Column,
    name: str = "cluster_id",
    tie_tolerance: float = 0,
) -> DataFrame:
    """Add the minimum of `squares` as `squared_distance` and its 1-based index as column `name`.

    Ties go to the lowest index. Distances within `tie_tolerance` of the minimum count as tied.
    """
    position = "array_position(squares, squared_distance)"
    if tie_tolerance:
        is_tied = (
            f"square -> sqrt(square) <= sqrt(squared_distance) + {tie_tolerance!r}D"
        )
        position = f"array_position(transform(squares, {is_tied}), true)"
    return (
        points.withColumn("squares", squares)
        .withColumn("squared_distance", F.array_min("squares"))
        .withColumn(name, F.expr(f"int({position})"))
        .drop("squares")
    )

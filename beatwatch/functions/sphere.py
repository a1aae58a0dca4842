"""Great-circle geometry using 3D Cartesian coordinates.

Chord length, the straight-line distance between two points, increases monotonically with
great-circle distance. Comparing chords needs no per-pair trigonometry and has no discontinuity at
the poles or the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METERS = 6_371_000
AXES = ("x", "y", "z")
# Floating-point error can make two equal distances differ by this much.
ROUNDING_TOLERANCE_METERS = 2e-8


def cartesian_coordinates() -> dict[str, Column]:
    """Convert `latitude` and `longitude` to earth-centred `x`, `y` and `z` in metres."""
    axis_distance = f"{EARTH_RADIUS_METERS} * cos(radians(latitude))"
    return dict(
        x=F.expr(f"{axis_distance} * cos(radians(longitude))"),
        y=F.expr(f"{axis_distance} * sin(radians(longitude))"),
        z=F.expr(f"{EARTH_RADIUS_METERS} * sin(radians(latitude))"),
    )


def chord_length(meters: float) -> float:
    """Convert a great-circle distance in metres to a chord length."""
    angle = min(meters / EARTH_RADIUS_METERS, math.pi)
    return 2 * EARTH_RADIUS_METERS * math.sin(angle / 2)


def great_circle_meters(squared_chord: Column | str) -> Column:
    """Convert a squared chord length to a great-circle distance in metres."""
    diameter = 2 * EARTH_RADIUS_METERS
    return F.asin(F.least(F.sqrt(squared_chord) / diameter, F.lit(1.0))) * diameter

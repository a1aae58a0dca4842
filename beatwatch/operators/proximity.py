"""Exact search for earlier nearby incidents, avoiding a quadratic self-join in dense areas.

Incidents are bucketed into spatiotemporal grid cells, and each one probes the few cells within its
search range. In a sparse cell, a probe is compared with each of a bounded number of members. Cells
are partitioned by region, so most incidents are shuffled only once for all their probes.

In a dense cell, members and probes are sorted into blocks of neighbouring points. Bounding boxes
resolve most block pairs: either no member is a predecessor of any probe, or every member is a
predecessor of every probe. Only the remaining block pairs are searched, each in its own task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwatch.functions.sphere import AXES, chord_length, cartesian_coordinates
from beatwatch.operators.block_search import RESULT_SCHEMA, search_blocks
from beatwatch.operators.frames import repartition_and_group, union_by_name
from beatwatch.operators.joins import join_lookup, salted_join
from beatwatch.operators.running import SEQUENCE, assign_sequence_numbers
from beatwatch.session import shuffle_partitions
from beatwatch.workspace import checkpoint

MAX_SPARSE_CELL_MEMBERS = 128
# Block size scales with the largest cell to limit block pairs, capped at what fits in a task.
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 20_000, 1_000_000
BLOCKS_PER_CELL = 64
# A cell spans this many search radii along each axis and in time, so a point probes only a few.
CELL_WIDTH_IN_RADII = 4
# A region spans 2**3 cells per axis: few probes leave it, yet all its sparse cells fit in a task.
REGION_BITS = 3

_CELL_KEYS = ["cell", "primary_type"]
_BLOCK_KEYS = [*_CELL_KEYS, "is_probe", "block"]
_POINT_COLUMNS = ("incident_id", "primary_type", "second", *AXES)
_RESULT_COLUMNS = ("incident_id", "primary_type", "patch", "predecessors", "latest")


@dataclass(frozen=True)
class ProximityThreshold:
    """Maximum distance and time between two matching incidents. Both limits are inclusive."""

    meters: float = 200
    hours: float = 24

    def __post_init__(self):
        if self.meters <= 0 or self.seconds <= 0:
            raise ValueError("The distance and the time must be positive")

    @property
    def chord(self) -> float:
        """The distance limit as a straight-line chord length."""
        return chord_length(self.meters)

    @property
    def seconds(self) -> int:
        """The time limit in whole seconds, the resolution of incident timestamps."""
        return round(self.hours * 3600)


def to_search_points(incidents: DataFrame) -> DataFrame:
    """Convert incidents to search points: ID, type, epoch `second` and Cartesian coordinates.

    Requires a unique `incident_id`, a `primary_type`, `occurred_at` and numeric coordinates.
    """
    points = incidents.withColumns(
        dict(cartesian_coordinates(), second=F.unix_seconds("occurred_at"))
    )
    return checkpoint(points.select(*_POINT_COLUMNS))


def find_predecessor_groups(
    points: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Find each incident's predecessors: earlier incidents of the same type within `threshold`.

    Incidents are ordered by time, then ID. The result splits an incident's predecessors into groups
    that each lie in one `patch`, a grid cube small enough that any two of its points are within the
    distance limit. Each row also has `incident_id`, `primary_type`, the group's count of
    `predecessors`, and the `latest` of them as a struct of `second` and `incident_id`.
    """
    members, probes = _assign_cells(points, threshold)
    dense_cells = checkpoint(
        members.groupBy(*_CELL_KEYS)
        .count()
        .filter(f"count > {MAX_SPARSE_CELL_MEMBERS}")
    )
    max_cell_rows = dense_cells.agg(F.max("count")).first()[0]
    if max_cell_rows is None:
        return _filter_predecessor_pairs(_pairs_by_region(points, threshold), threshold)

    sparse_members = join_lookup(members, dense_cells, _CELL_KEYS, "left_anti")
    cell_rows = union_by_name([members, probes.drop("region")])
    dense_rows = checkpoint(
        join_lookup(cell_rows, dense_cells, _CELL_KEYS, "left_semi")
    )
    # A sparse cell can still be probed by every member of an adjacent dense cell.
    _, from_dense = _assign_cells(
        dense_rows.filter("NOT is_probe").select(*_POINT_COLUMNS), threshold
    )
    border_probes = join_lookup(from_dense, dense_cells, _CELL_KEYS, "left_anti")
    border_members = join_lookup(
        sparse_members, border_probes.select("cell").distinct(), ["cell"], "left_semi"
    )
    block_rows = min(
        max(max_cell_rows // BLOCKS_PER_CELL, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS
    )
    return (
        _filter_predecessor_pairs(
            _pairs_by_region(sparse_members, threshold), threshold
        )
        .unionByName(
            _filter_predecessor_pairs(
                salted_join(
                    border_probes, _to_neighbour_rows(border_members), _CELL_KEYS
                ),
                threshold,
            )
        )
        .unionByName(_search_dense_cells(dense_rows, threshold, block_rows))
    )


def _cell_indexes(threshold: ProximityThreshold) -> dict[str, list[str]]:
    """Build SQL for a point's first probed cell, own cell and last probed cell on each axis."""
    chord = f"{threshold.chord!r}D"
    # Backward and forward search distance along each axis.
    search_ranges = dict.fromkeys(AXES, (chord, chord)) | {
        "second": (threshold.seconds, 0)
    }
    return {
        axis: [
            f"floor(({position}) / ({CELL_WIDTH_IN_RADII} * {lookback}))"
            for position in (f"{axis} - {lookback}", axis, f"{axis} + {lookahead}")
        ]
        for axis, (lookback, lookahead) in search_ranges.items()
    }


def _assign_cells(
    points: DataFrame, threshold: ProximityThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return a member row for each point's own cell and probe rows for all cells in its range."""
    probes = points
    own_indexes = []
    probed_indexes = []
    for axis, (first, own, last) in _cell_indexes(threshold).items():
        own_indexes.append(own)
        probed_indexes.append(f"probed_{axis}")
        probes = probes.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS probed_{axis}"
        )
    patch = _cube_id_sql(0.999 * threshold.chord / math.sqrt(len(AXES)))
    members = points.selectExpr(
        "*",
        f"xxhash64({', '.join(own_indexes)}) AS cell",
        f"{patch} AS patch",
        "false AS is_probe",
    )
    region = _region_id_sql(f"{index} >> {REGION_BITS}" for index in probed_indexes)
    return members, probes.selectExpr(
        *points.columns,
        f"xxhash64({', '.join(probed_indexes)}) AS cell",
        f"{region} AS region",
        "true AS is_probe",
    )


def _pairs_by_region(points: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Join each probe to every member of the probed cell. All points must be in sparse cells.

    A point is shuffled once to each partition that holds a region within its search range, and is
    exploded into probes after the shuffle.
    """
    # Regions vary more in size than cells do, so use twice the usual number of partitions.
    n_partitions = 2 * shuffle_partitions(points.sparkSession)
    indexes = _cell_indexes(threshold)
    for axis, (first, _, last) in indexes.items():
        bounds = (
            f"{first} >> {REGION_BITS} AS from_{axis}",
            f"{last} >> {REGION_BITS} AS to_{axis}",
        )
        points = points.selectExpr("*", *bounds)
    corners = product(*((f"from_{axis}", f"to_{axis}") for axis in indexes))
    partition_ids = ", ".join(
        f"pmod({_region_id_sql(corner)}, {n_partitions})" for corner in corners
    )
    replicated = points.selectExpr(
        *_POINT_COLUMNS, f"explode(array_distinct(array({partition_ids}))) AS task"
    )
    _, probes = _assign_cells(
        replicated.repartitionById(n_partitions, "task"), threshold
    )
    probes = probes.filter(f"pmod(region, {n_partitions}) = task")
    # Every point also probes its own cell, so deriving members from probes avoids another shuffle.
    members, _ = _assign_cells(probes.withColumnRenamed("cell", "probed"), threshold)
    return probes.join(
        _to_neighbour_rows(members.filter("cell = probed"), "task"),
        [*_CELL_KEYS, "task"],
    )


def _to_neighbour_rows(members: DataFrame, *extra_columns: str) -> DataFrame:
    columns = (
        *_CELL_KEYS,
        *extra_columns,
        *(f"{axis} AS other_{axis}" for axis in AXES),
    )
    return members.selectExpr(*columns, "patch", "(second, incident_id) AS latest")


def _filter_predecessor_pairs(
    pairs: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Keep the sparse-cell pairs in which the member is a predecessor of the probe."""
    return (
        pairs.filter(f"latest.second BETWEEN second - {threshold.seconds} AND second")
        .filter("latest.second < second OR latest.incident_id < incident_id")
        .filter(_within_distance_sql("({0} - other_{0})", threshold))
        .withColumn("predecessors", F.lit(1))
        .select(*_RESULT_COLUMNS)
    )


def _search_dense_cells(
    df: DataFrame, threshold: ProximityThreshold, block_rows: int
) -> DataFrame:
    """Find the predecessor groups among the members and probes of dense cells."""
    grid_levels = [
        F.expr(_cube_id_sql(threshold.chord / divisor)) for divisor in (2, 8, 64)
    ]
    order_by = [*_CELL_KEYS, "is_probe", "patch", *grid_levels, "second", "incident_id"]
    df, _ = assign_sequence_numbers(df, order_by)
    df = df.withColumn("block", F.expr(f"{SEQUENCE} div {block_rows}"))
    block_pairs = checkpoint(_find_candidate_block_pairs(df, threshold))

    full_matches = block_pairs.filter("is_settled").groupBy(
        *_CELL_KEYS, "probe_block", "patch"
    )
    totals = full_matches.agg(
        F.sum("size").alias("predecessors"), F.max("last").alias("latest")
    )
    probes = df.filter("is_probe").selectExpr(
        *_CELL_KEYS, "incident_id", "block AS probe_block"
    )
    resolved = join_lookup(probes, totals, [*_CELL_KEYS, "probe_block"])

    unpivot_blocks = (
        "stack(2, true, probe_block, false, member_block) AS (is_probe, block)"
    )
    unresolved = block_pairs.filter("NOT is_settled").selectExpr(
        *_CELL_KEYS, "probe_block", "member_block"
    )
    search_input = join_lookup(
        df, unresolved.selectExpr("*", unpivot_blocks), _BLOCK_KEYS
    )
    search = partial(search_blocks, chord=threshold.chord, seconds=threshold.seconds)
    search_results = (
        repartition_and_group(search_input, unresolved.columns)
        .applyInArrow(lambda blocks: search(blocks), RESULT_SCHEMA)
        .withColumn(
            "latest", F.expr("(latest_second AS second, latest_id AS incident_id)")
        )
    )
    return resolved.select(*_RESULT_COLUMNS).unionByName(
        search_results.select(*_RESULT_COLUMNS)
    )


def _find_candidate_block_pairs(
    df: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Pair each probe block with the member blocks whose bounding boxes may hold a predecessor.

    A pair `is_settled` if all its members lie in one patch and are predecessors of every probe.
    """
    boxes = df.groupBy(*_BLOCK_KEYS).agg(
        *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in AXES),
        F.expr("min((second, incident_id)) AS first"),
        F.expr("max((second, incident_id)) AS last"),
        F.expr("if(min(patch) = max(patch), min(patch), NULL) AS patch"),
        F.expr("count(*) AS size"),
    )
    boxes = checkpoint(boxes)
    probes = boxes.filter("is_probe").selectExpr(*_CELL_KEYS, "struct(*) AS p")
    members = boxes.filter("NOT is_probe").selectExpr(*_CELL_KEYS, "struct(*) AS m")
    min_delta = "greatest(p.min_{0} - m.max_{0}, m.min_{0} - p.max_{0}, 0D)"
    max_delta = "greatest(p.max_{0} - m.min_{0}, m.max_{0} - p.min_{0})"
    overlaps_window = (
        f"m.first < p.last AND m.last.second >= p.first.second - {threshold.seconds}"
    )
    all_in_window = (
        f"m.last < p.first AND m.first.second >= p.last.second - {threshold.seconds}"
    )
    all_in_radius = (
        f"m.patch IS NOT NULL AND {_within_distance_sql(max_delta, threshold)}"
    )
    return (
        join_lookup(probes, members, _CELL_KEYS)
        .filter(f"{overlaps_window} AND {_within_distance_sql(min_delta, threshold)}")
        .selectExpr(
            *_CELL_KEYS,
            "p.block AS probe_block",
            "m.block AS member_block",
            "m.patch",
            "m.size",
            "m.last",
            f"{all_in_window} AND {all_in_radius} AS is_settled",
        )
    )


def _region_id_sql(indexes: Iterable[str]) -> str:
    """Build SQL for the hash that assigns a region to a partition. Collisions are allowed."""
    return f"hash(primary_type, {', '.join(indexes)})"


def _cube_id_sql(side_length: float) -> str:
    """Build SQL for the ID of the grid cube of the given side length that contains a point."""
    indexes = (f"floor({axis} / {side_length!r}D)" for axis in AXES)
    return f"xxhash64({', '.join(indexes)})"


def _within_distance_sql(delta_template: str, threshold: ProximityThreshold) -> str:
    """Build a SQL predicate for the distance limit from a template for the delta on axis `{0}`."""
    squares = (
        f"{delta_template.format(axis)} * {delta_template.format(axis)}"
        for axis in AXES
    )
    return f"{' + '.join(squares)} <= {threshold.chord**2!r}D"

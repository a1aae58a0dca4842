"""Centre initialisation for k-means.

Poor initialisation leaves k-means in a poor local optimum, and multiple restarts on the full data
are expensive. Each group's points are therefore aggregated onto a grid with a bounded number of
non-empty cells, and the restarts run on that summary. The best result then needs only a few
iterations to converge on the full data.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwatch.operators.frames import repartition_and_group
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.places import COORDINATE_COLUMNS

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_CELLS = 4096
# Cell widths in degrees, from about a centimetre upwards. Zero disables binning.
CELL_WIDTHS = (0.0, *(3.0**power for power in range(-14, 5)))
NUM_RESTARTS = 10
MAX_STEPS = 50


def initialise_centres(
    points: DataFrame,
    keys: Sequence[str],
    k_values: Sequence[int],
    seed: int,
    max_cells: int,
) -> DataFrame:
    """Return initial `centres` as sorted [latitude, longitude] pairs, one row per key and `k`.

    `points` must have a positive `weight`. A group with fewer than k distinct points gets one
    centre per point. The result does not depend on the input partitioning. Groups with more than
    roughly `max_cells` distinct points are initialised on a coarser grid.
    """
    summary = _grid_summary(points, keys, max_cells).withColumn(
        "k", F.explode(F.lit(list(k_values)))
    )
    model_keys = [*keys, "k"]
    schema = (
        f"{summary.select(*model_keys).schema.toDDL()}, centres array<array<double>>"
    )
    groups = repartition_and_group(summary, model_keys)
    return groups.applyInArrow(
        lambda cells: _select_best_centres(cells, model_keys, seed), schema
    )


def _grid_summary(points: DataFrame, keys: Sequence[str], max_cells: int) -> DataFrame:
    """Compute each group's weighted cell centroids on the finest grid within about `max_cells`."""
    candidates = (
        f"if(approx_count_distinct({_cell_id_sql(width)}, 0.15) <= {max_cells}, {width}, NULL)"
        for width in (f"{degrees!r}D" for degrees in CELL_WIDTHS)
    )
    fallback_width = "max(greatest(abs(latitude), abs(longitude))) / 16"
    finest_width = F.expr(
        f"coalesce({', '.join(candidates)}, {fallback_width}) AS width"
    )
    widths = points.groupBy(*keys).agg(finest_width)
    if keys:
        with_width = join_lookup(points, widths, keys)
    else:
        with_width = points.withColumn("width", widths.scalar())
    return with_width.groupBy(*keys, F.expr(_cell_id_sql("width")).alias("cell")).agg(
        *(
            F.expr(f"sum({axis} * weight) / sum(weight) AS {axis}")
            for axis in COORDINATE_COLUMNS
        ),
        F.expr("double(sum(weight)) AS weight"),
    )


def _cell_id_sql(width: str) -> str:
    """Build SQL for a point's cell ID. Adding zero normalises -0.0 to 0.0."""
    indexes = (
        f"if({width} = 0, {axis}, rint({axis} / {width})) + 0D"
        for axis in COORDINATE_COLUMNS
    )
    return f"xxhash64({', '.join(indexes)})"


def _select_best_centres(
    cells: pa.Table, model_keys: Sequence[str], seed: int
) -> pa.Table:
    cells = cells.sort_by("cell")
    points = cells["latitude"].to_numpy() + 1j * cells["longitude"].to_numpy()
    weights = cells["weight"].to_numpy()
    k = cells["k"][0].as_py()
    rng = np.random.default_rng(seed)
    initial_centres = (
        _kmeans_plus_plus(points, weights, k, rng) for _ in range(NUM_RESTARTS)
    )
    candidates = (
        _run_lloyd_iterations(points, weights, initial) for initial in initial_centres
    )
    best = min(
        candidates,
        key=lambda centres: weights @ _squared_distances(points, centres).min(axis=0),
    )
    centres = sorted([centre.real, centre.imag] for centre in best)
    return cells.select(model_keys)[:1].append_column("centres", pa.array([centres]))


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances, one row per centre. Points are complex: latitude + i longitude."""
    deltas = points - centres[:, None]
    return deltas.real**2 + deltas.imag**2


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k-means++ centres by weight times squared distance to the nearest chosen centre."""
    centres, scores = points[:0], weights
    while len(centres) < k and scores.sum() > 0:
        centres = np.append(centres, rng.choice(points, p=scores / scores.sum()))
        scores = weights * _squared_distances(points, centres).min(axis=0)
    return centres


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Update centres until they converge, a cluster would be empty, or `MAX_STEPS` is reached."""
    labels = _squared_distances(points, centres).argmin(axis=0)
    for _ in range(MAX_STEPS):
        member_weights = (labels == np.arange(len(centres))[:, None]) * weights
        new_centres = (member_weights * points).sum(axis=1) / member_weights.sum(axis=1)
        new_labels = _squared_distances(points, new_centres).argmin(axis=0)
        if np.count_nonzero(np.bincount(new_labels)) < len(centres):
            break
        centres = new_centres
        converged = np.array_equal(new_labels, labels)
        labels = new_labels
        if converged:
            break
    return centres

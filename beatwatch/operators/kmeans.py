"""K-means on raw degrees of latitude and longitude.

Each Lloyd iteration is a single aggregation over all points, for any number of models. MLlib's
`KMeans` is unsuitable here: it fits one model at a time, does not accept initial centres, and its
single random initialisation often converges to a poor local optimum when one address accounts for
a large share of incidents.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwatch.operators.joins import join_lookup
from beatwatch.operators.places import COORDINATE_COLUMNS, with_nearest
from beatwatch.operators.seeding import SUMMARY_CELLS, initialise_centres
from beatwatch.workspace import checkpoint

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 20
# Convergence tolerances for centre movement, in degrees: about 10 m and about one city block.
FINE_TOLERANCE = 1e-4
BLOCK_TOLERANCE = 1e-3

_SUM_COLUMNS = ("weight", "latitude", "longitude", "cost")

Centres = Sequence[Sequence[float]]


@dataclass(frozen=True)
class Cluster:
    """A centre with its assigned points' mean, total weight and weighted squared-distance sum."""

    centre: tuple[float, float]
    mean: tuple[float, float]
    weight: float = 0
    cost: float = 0.0


def to_weighted_points(points: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate points per key, recording each point's row count as `weight`."""
    return points.groupBy(*keys, *COORDINATE_COLUMNS).agg(F.count("*").alias("weight"))


def fit_clusters(
    points: DataFrame,
    k_values: Sequence[int],
    seed: int,
    tolerance: float = BLOCK_TOLERANCE,
    summary_cells: int = SUMMARY_CELLS,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, list[Cluster]]:
    """Fit weighted k-means for each k in `k_values`, returning clusters ordered south to north.

    A model has fewer than k clusters only if there are fewer than k distinct points. All models
    share each pass over the data.
    """
    initial = dict(
        sorted(initialise_centres(points, [], k_values, seed, summary_cells).collect())
    )
    fits, _ = refine_centres(points, list(initial.values()), max_iterations, tolerance)
    centres = [
        sorted(cluster.mean for cluster in fit if cluster.weight) for fit in fits
    ]
    return {k: [] for k in k_values} | dict(
        zip(initial, assign_clusters(points, centres))
    )


def refine_centres(
    points: DataFrame,
    models: Sequence[Centres],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = FINE_TOLERANCE,
) -> tuple[list[list[Cluster]], int]:
    """Run Lloyd iterations until every model converges or `max_iterations` is reached.

    Returns the last iteration's clusters, whose means are the final centres, and the number of
    iterations run.
    """
    for iteration in range(1, max_iterations + 1):
        fits = assign_clusters(points, models)
        if all(math.dist(c.centre, c.mean) <= tolerance for fit in fits for c in fit):
            break
        models = [[cluster.mean for cluster in fit] for fit in fits]
    return fits, iteration


def assign_clusters(
    points: DataFrame, models: Sequence[Centres]
) -> list[list[Cluster]]:
    """Assign points to their nearest centre in every model in one pass. Ties go to the first."""
    if not any(models):
        return [[] for _ in models]
    sum_partition = partial(
        _partition_sums, models=[np.array(centres) for centres in models]
    )
    sums = points.selectExpr(*COORDINATE_COLUMNS, "double(weight)").mapInArrow(
        sum_partition,
        f"model bigint, centre bigint, {', '.join(f'{name} double' for name in _SUM_COLUMNS)}",
    )
    fits = [
        [Cluster(tuple(centre), tuple(centre)) for centre in centres]
        for centres in models
    ]
    for model, centre, *totals in (
        sums.groupBy("model", "centre").sum(*_SUM_COLUMNS).collect()
    ):
        weight, lat_sum, lon_sum, cost = totals
        if weight:
            mean = (lat_sum / weight, lon_sum / weight)
            fits[model][centre] = Cluster(
                fits[model][centre].centre, mean, weight, cost
            )
    return fits


def _partition_sums(
    batches: Iterable[pa.RecordBatch], models: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield the weighted partial sums of a partition's points, per model and nearest centre."""
    sums = [np.zeros((len(_SUM_COLUMNS), len(centres))) for centres in models]
    for batch in batches:
        lat, lon, weight = (column.to_numpy() for column in batch.columns)
        for centres, totals in zip(models, sums):
            nearest = np.zeros(len(batch), dtype=int)
            min_sq_dist = np.full(len(batch), np.inf)
            for index, (centre_lat, centre_lon) in enumerate(centres):
                sq_dist = (lat - centre_lat) ** 2 + (lon - centre_lon) ** 2
                nearest[sq_dist < min_sq_dist] = index
                np.minimum(min_sq_dist, sq_dist, out=min_sq_dist)
            for total, value in zip(totals, (1, lat, lon, min_sq_dist)):
                total += np.bincount(nearest, weight * value, len(centres))
    for model, totals in enumerate(sums):
        centres = np.arange(totals.shape[1])
        key_columns = dict(model=np.full_like(centres, model), centre=centres)
        yield pa.record_batch(key_columns | dict(zip(_SUM_COLUMNS, totals)))


def fit_clusters_by_key(
    points: DataFrame, key: str, k: int, seed: int, summary_cells: int = SUMMARY_CELLS
) -> DataFrame:
    """Fit weighted k-means for each non-null key, sharing each pass across all keys.

    Returns the key, `cluster_id` numbered south to north, the centre's `latitude` and `longitude`,
    and the cluster's total `weight`. Centres stay in a DataFrame to support any number of keys.
    """
    sq_dists = F.array(
        *(_squared_distance_to(f"get(centres, {index})") for index in range(k))
    )
    centre = F.expr("centres[cluster_id - 1][0] AS y"), F.expr(
        "centres[cluster_id - 1][1] AS x"
    )
    weight = F.sum("weight")
    mean = F.array(
        *(F.sum(F.col(axis) * F.col("weight")) / weight for axis in COORDINATE_COLUMNS)
    )

    models = initialise_centres(points, [key], [k], seed, summary_cells).drop("k")
    for _ in range(MAX_ITERATIONS):
        assignments = with_nearest(join_lookup(points, models, [key]), sq_dists)
        grouped = assignments.groupBy(key, "cluster_id", *centre)
        clusters = checkpoint(grouped.agg(mean.alias("mean"), weight.alias("weight")))
        if clusters.filter(
            f"hypot(mean[0] - y, mean[1] - x) > {BLOCK_TOLERANCE}"
        ).isEmpty():
            break
        models = clusters.groupBy(key).agg(
            F.sort_array(F.collect_list("mean")).alias("centres")
        )
    return clusters.selectExpr(
        key, "cluster_id", "y AS latitude", "x AS longitude", "weight"
    )


def _squared_distance_to(centre: str) -> Column:
    lat_delta = f"(latitude - {centre}[0])"
    lon_delta = f"(longitude - {centre}[1])"
    return F.expr(f"{lat_delta} * {lat_delta} + {lon_delta} * {lon_delta}")

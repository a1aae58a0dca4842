"""K-means crime hotspots, numbered from south to north. Records are not deduplicated.

Centroids are initialised on a grid of about `summary_cells` cells, then refined on all points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwatch.operators.kmeans import (
    FINE_TOLERANCE,
    fit_clusters,
    fit_clusters_by_key,
    to_weighted_points,
)
from beatwatch.operators.places import (
    COORDINATE_COLUMNS,
    filter_finite_points,
    filter_valid_locations,
)
from beatwatch.operators.seeding import SUMMARY_CELLS
from beatwatch.schemas import HOTSPOTS
from beatwatch.sources.console import preview
from beatwatch.sources.stores import Target, open_store
from beatwatch.sources.tables import Source, read_table, create_small_df
from beatwatch.workspace import cached


def hotspot_centers(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    k: int = 5,
    seed: int = 42,
    summary_cells: int = SUMMARY_CELLS,
) -> DataFrame:
    """Find the city's hotspots and print their centroids and the total number of valid points.

    The unrounded centroids are stored in `hotspots`.
    """
    hotspots = hotspot_table(
        spark, source, target, k=k, seed=seed, summary_cells=summary_cells
    )
    centroids = hotspots.select(
        "cluster_id",
        *(F.round(axis, 6).alias(axis) for axis in COORDINATE_COLUMNS),
        hotspots.agg(F.sum("crime_count")).scalar().alias("valid_points"),
    )
    preview("Hotspot centres", centroids.orderBy("cluster_id"), k)
    return centroids


def hotspot_table(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    k: int = 5,
    seed: int = 42,
    summary_cells: int = SUMMARY_CELLS,
) -> DataFrame:
    """Rebuild the `hotspots` table with the centroid and crime count of each k-means cluster."""
    hotspots = find_hotspots(
        read_table(spark, source, "incidents"), k, seed, summary_cells
    )
    return open_store(spark, target).replace(HOTSPOTS, hotspots)


def find_hotspots(
    incidents: DataFrame, k: int = 5, seed: int = 42, summary_cells: int = SUMMARY_CELLS
) -> DataFrame:
    """Cluster incident locations and return the rows for the `hotspots` table.

    All finite coordinates are included, so (0, 0) placeholders form their own hotspot.
    """
    with cached(to_weighted_points(filter_finite_points(incidents))) as points:
        clusters = fit_clusters(points, [k], seed, FINE_TOLERANCE, summary_cells)[k]
    rows = [
        (index + 1, *cluster.centre, int(cluster.weight))
        for index, cluster in enumerate(clusters)
    ]
    return create_small_df(incidents.sparkSession, rows, HOTSPOTS.ddl)


def hotspot_count_selection(
    spark: SparkSession,
    source: Source,
    *,
    min_k: int = 2,
    max_k: int = 10,
    seed: int = 42,
    summary_cells: int = SUMMARY_CELLS,
) -> DataFrame:
    """Fit k-means for a range of k and return per-cluster costs for the elbow method.

    The cost is the sum of squared distances, with distances in degrees. Choose the k at which it
    levels off. Values of k greater than the number of distinct points are omitted.
    """
    with cached(
        to_weighted_points(
            filter_valid_locations(read_table(spark, source, "incidents"))
        )
    ) as points:
        clusters_by_k = fit_clusters(
            points, range(min_k, max_k + 1), seed, summary_cells=summary_cells
        )
    rows = [
        (k, index + 1, *cluster.centre, int(cluster.weight), cluster.cost)
        for k, clusters in clusters_by_k.items()
        if len(clusters) == k
        for index, cluster in enumerate(clusters)
    ]
    cluster_costs = create_small_df(spark, rows, f"k int, {HOTSPOTS.ddl}, cost double")
    return cluster_costs.withColumn(
        "valid_points", F.sum("crime_count").over(Window.partitionBy("k"))
    )


def hotspots_by_type(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 5,
    seed: int = 42,
    summary_cells: int = SUMMARY_CELLS,
) -> DataFrame:
    """Find hotspots separately for each crime type."""
    incidents = read_table(spark, source, "incidents").filter(
        "primary_type IS NOT NULL"
    )
    with cached(
        to_weighted_points(filter_valid_locations(incidents), "primary_type")
    ) as points:
        clusters = fit_clusters_by_key(points, "primary_type", k, seed, summary_cells)
    type_points = (
        F.sum("weight").over(Window.partitionBy("primary_type")).alias("type_points")
    )
    return clusters.select("*", type_points).withColumnRenamed("weight", "crime_count")

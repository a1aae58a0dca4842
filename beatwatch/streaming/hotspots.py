"""Streaming hotspot jobs: scoring events against fixed centres, and online k-means clustering."""

from __future__ import annotations

import sys
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.functions.fields import to_microseconds
from beatwatch.operators.events import get_valid_events
from beatwatch.operators.frames import union_by_name
from beatwatch.operators.kmeans import (
    BLOCK_TOLERANCE,
    Centres,
    Cluster,
    fit_clusters,
    refine_centres,
)
from beatwatch.operators.places import (
    COORDINATE_COLUMNS,
    filter_finite_points,
    filter_valid_locations,
    site_array,
    squared_distances,
    with_nearest,
)
from beatwatch.operators.seeding import SUMMARY_CELLS
from beatwatch.plans.geography.hotspots import find_hotspots
from beatwatch.schemas import HOTSPOTS, Table
from beatwatch.sources import files
from beatwatch.sources.stores import FolderStore, Target
from beatwatch.sources.tables import Source, read_table, create_small_df
from beatwatch.streaming.runner import Batch, StreamJob, StreamOptions
from beatwatch.workspace import cached

SCORING_CENTRES = replace(HOTSPOTS, name="scoring_centres")
TAGGED_EVENTS = Table(
    "tagged_events",
    dict(
        message_id="bigint",
        latitude="double",
        longitude="double",
        cluster_id="int",
        center_latitude="double",
        center_longitude="double",
    ),
    key=("message_id",),
)
_CENTRES = Table(
    "centres",
    dict(cluster_id="int", latitude="double", longitude="double", weight="double"),
)
LIVE_HOTSPOTS = Table(
    "live_hotspots",
    dict(_CENTRES.columns, as_of="timestamp"),
    key=("as_of", "cluster_id"),
)
HOTSPOT_TRACKS = replace(LIVE_HOTSPOTS, name="live_hotspot_tracks")


def hotspot_scoring_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    k: int = 5,
    seed: int = 42,
    summary_cells: int = SUMMARY_CELLS,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Fit hotspots on the incident history, then tag each live event with the nearest one.

    The centres are saved with the checkpoint, so a resumed stream reuses them. The events are
    written to `tagged_events`.
    """
    job = StreamJob(spark, "tagged_events", source, target, options)
    model_store = FolderStore(spark, job.folder)
    if not files.is_complete(spark, model_store.path(SCORING_CENTRES.name)):
        incidents = read_table(spark, source, "incidents")
        model_store.replace(
            SCORING_CENTRES, find_hotspots(incidents, k, seed, summary_cells)
        )
    centres = _collect_centres(model_store.read(SCORING_CENTRES))

    def tag_events(messages: DataFrame) -> DataFrame:
        points = filter_finite_points(get_valid_events(messages, *COORDINATE_COLUMNS))
        centre = F.get(site_array(centres), F.col("cluster_id") - 1)
        assigned = with_nearest(points, squared_distances(centres))
        return assigned.withColumns(
            dict(center_latitude=centre[0], center_longitude=centre[1])
        )

    job.run(tag_events(job.messages()), job.append_to(TAGGED_EVENTS))
    return job.store.read(TAGGED_EVENTS)


def online_hotspot_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    k: int = 5,
    half_life_hours: float = 48,
    tolerance: float = BLOCK_TOLERANCE,
    min_live_share: float = 0.001,
    min_weight: float = 1e-100,
    seed: int = 42,
    summary_cells: int = SUMMARY_CELLS,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update hotspot centres from live events using online k-means with exponential decay.

    An event's weight halves every `half_life_hours` of arrival time. Each centre summarizes all its
    assigned events, so the state is k rows, and its `weight` is their total decayed weight at
    `as_of`. `live_hotspots` has the current centres and `live_hotspot_tracks` their past positions.

    Each micro-batch refines the centres until none shifts by more than `tolerance` degrees. If a
    cluster has less than `min_live_share` of the total weight, all centres are reinitialized.
    Points whose weight has decayed to `min_weight` are dropped to avoid floating-point underflow.
    """
    job = StreamJob(spark, "live_hotspots", source, target, options)
    state = job.state(LIVE_HOTSPOTS)
    half_life_micros = to_microseconds(half_life_hours * 3600)

    def extract_points(messages: DataFrame) -> DataFrame:
        points = filter_valid_locations(get_valid_events(messages, *COORDINATE_COLUMNS))
        return points.selectExpr(
            *COORDINATE_COLUMNS, "1D AS weight", "arrived_at AS as_of"
        )

    def update_clusters(points: DataFrame, centres: Centres) -> list[Cluster]:
        if len(centres) == k:
            [clusters], _ = refine_centres(points, [centres], sys.maxsize, tolerance)
            weights = [cluster.weight for cluster in clusters]
            if min(weights) >= min_live_share * sum(weights):
                return clusters
        return fit_clusters(points, [k], seed, tolerance, summary_cells, sys.maxsize)[k]

    def process_batch(batch: Batch) -> None:
        previous_state = state.before(batch.number)
        with cached(
            union_by_name([batch.rows, previous_state.drop("cluster_id")])
        ) as points:
            latest_micros = points.agg(F.max(F.unix_micros("as_of"))).first()[0] or 0
            decayed_weight = F.expr(
                f"weight * pow(0.5, ({latest_micros} - unix_micros(as_of)) / {half_life_micros})"
            )
            decayed_points = points.withColumn("weight", decayed_weight).filter(
                F.col("weight") > min_weight
            )
            clusters = update_clusters(decayed_points, _collect_centres(previous_state))
        rows = [
            (cluster_id, *cluster.mean, cluster.weight)
            for cluster_id, cluster in enumerate(clusters, start=1)
        ]
        as_of = F.timestamp_micros(F.lit(latest_micros)).alias("as_of")
        centres = create_small_df(spark, rows, _CENTRES.ddl).select("*", as_of)
        current_state = state.save(batch.number, centres)
        job.store.replace(LIVE_HOTSPOTS, current_state)
        job.store.append(HOTSPOT_TRACKS, current_state, batch.name)

    job.run(job.in_order(extract_points), process_batch)
    return job.store.read(LIVE_HOTSPOTS)


def _collect_centres(hotspots: DataFrame) -> Centres:
    return [
        row[1:]
        for row in sorted(hotspots.select("cluster_id", *COORDINATE_COLUMNS).collect())
    ]

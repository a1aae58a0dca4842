"""Streaming jobs that maintain one row per sliding window or session of high district activity.

The jobs use no watermark. Each micro-batch aggregates its messages, looks up the affected windows
regardless of age, and upserts only those. Results are therefore independent of message order, and
a window's row is final once its last message has been processed.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwatch.functions.fields import to_microseconds
from beatwatch.operators.frames import union_by_name
from beatwatch.operators.sessions import sessionize
from beatwatch.schemas import Table
from beatwatch.sources.stores import Target
from beatwatch.sources.tables import Source
from beatwatch.streaming.detectors import district_events
from beatwatch.streaming.runner import Batch, StreamJob, StreamOptions
from beatwatch.workspace import checkpoint_with_metric

SLIDING_ALERTS = Table(
    "sliding_alerts",
    dict(
        district="string",
        window_start="timestamp",
        window_end="timestamp",
        event_count="bigint",
    ),
    key=("window_start", "district"),
)
ACTIVITY_SESSIONS = Table(
    "activity_sessions",
    dict(
        district="string",
        started_at="timestamp",
        ended_at="timestamp",
        event_count="bigint",
    ),
    key=("started_at", "district"),
)

_PANE_COUNTS = Table(
    "pane_counts", dict(district="string", pane="timestamp", count="bigint")
)
# Changelog for sessions of any size. A superseded session is retracted by a negated-count row.
_SESSION_CHANGES = replace(ACTIVITY_SESSIONS, name="session_changes")
_SESSION_SPAN_COLUMNS = ("district", "started_at", "ended_at")


def sliding_window_alert_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    length_seconds: float = 300,
    slide_seconds: float = 60,
    threshold: int = 100,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert into `sliding_alerts` each sliding window where a district exceeds the threshold."""
    length_us = to_microseconds(length_seconds)
    slide_us = to_microseconds(slide_seconds)
    if not 0 < slide_us <= length_us:
        raise ValueError("The slide must be positive and no longer than the window")
    job = StreamJob(spark, "sliding_alerts", source, target, options)
    journal = job.journal(_PANE_COUNTS, "pane")
    # Pre-aggregate into non-overlapping panes so only pane counts are replicated across windows.
    pane = F.window(
        "arrived_at", f"{math.gcd(length_us, slide_us)} microseconds"
    ).start.alias("pane")
    window = F.window("pane", f"{length_us} microseconds", f"{slide_us} microseconds")

    def process_batch(batch: Batch) -> None:
        counts = batch.rows.select("district", pane).groupBy("district", "pane").count()
        panes, min_pane_us, max_pane_us = journal.add(batch.number, counts)
        if min_pane_us is None:
            return
        panes = panes.withColumn("is_new", F.lit(True))
        if (
            prior_panes := journal.before(
                batch.number, min_pane_us - length_us, max_pane_us + length_us
            )
        ) is not None:
            panes = union_by_name([panes, prior_panes])
        windows = panes.groupBy("district", window).agg(
            F.sum("count").alias("event_count"), F.max("is_new").alias("is_touched")
        )
        alerts = windows.filter(
            F.col("is_touched") & (F.col("event_count") > threshold)
        )
        columns = (
            "window.start AS window_start",
            "window.end AS window_end",
            "false AS deleted",
        )
        job.store.upsert(
            SLIDING_ALERTS, alerts.selectExpr("district", "event_count", *columns)
        )

    job.run(district_events(job.messages()), process_batch)
    return job.store.read(SLIDING_ALERTS)


def district_activity_sessions_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    gap_seconds: float = 60,
    min_events: int = 5,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Sessionize events by district into `activity_sessions`, with time ranges and event counts.

    A session ends after more than `gap_seconds` of inactivity. A late message can merge two
    sessions.
    """
    job = StreamJob(spark, "activity_sessions", source, target, options)
    journal = job.journal(_SESSION_CHANGES, "ended_at")
    gap_us = to_microseconds(gap_seconds)

    def process_batch(batch: Batch) -> None:
        events = batch.rows.withColumn("event_count", F.lit(1))
        sessions = sessionize(
            events, ["district"], "arrived_at", gap_seconds, event_count=F.sum
        )
        sessions, min_start_us = checkpoint_with_metric(
            sessions, F.min(F.unix_micros("started_at"))
        )
        prior_changes = (
            None
            if min_start_us is None
            else journal.before(batch.number, min_start_us - gap_us)
        )
        changes = (
            sessions
            if prior_changes is None
            else _merge_sessions(sessions, prior_changes, gap_us)
        )
        changes = journal.add(batch.number, changes).rows.filter(
            f"abs(event_count) >= {min_events}"
        )
        job.store.upsert(
            ACTIVITY_SESSIONS, changes.selectExpr("*", "event_count < 0 AS deleted")
        )

    job.run(district_events(job.messages()), process_batch)
    return job.store.read(ACTIVITY_SESSIONS)


def _merge_sessions(
    new_sessions: DataFrame, prior_changes: DataFrame, gap_us: int
) -> DataFrame:
    """Merge new sessions with existing ones and emit retractions for the superseded sessions.

    Each district has at most one session per gap interval here, regardless of message volume.
    """
    existing_sessions = prior_changes.groupBy(*_SESSION_SPAN_COLUMNS).agg(
        F.sum("event_count").alias("event_count")
    )
    spans = union_by_name(
        [
            new_sessions.withColumn("is_new", F.lit(True)),
            existing_sessions.filter("event_count > 0"),
        ]
    )
    district_window = Window.partitionBy("district").orderBy("started_at", "is_new")
    max_prior_end = F.max("ended_at").over(
        district_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    affected_spans = (
        spans.withColumn(
            "opens", F.unix_micros("started_at") - F.unix_micros(max_prior_end) > gap_us
        )
        .withColumn("session", F.count_if("opens").over(district_window))
        .withColumn(
            "is_touched",
            F.max("is_new").over(Window.partitionBy("district", "session")),
        )
        .filter("is_touched")
    )
    merged_sessions = affected_spans.groupBy("district", "session").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("event_count").alias("event_count"),
    )
    retractions = affected_spans.filter("is_new IS NULL").selectExpr(
        *_SESSION_SPAN_COLUMNS, "-event_count AS event_count"
    )
    return union_by_name([merged_sessions, retractions])

"""Ingestion streams that format, validate or deduplicate messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.operators.events import (
    ARRIVAL_ORDER,
    VALID,
    decode_events,
    get_parseable_events,
    get_valid_events,
)
from beatwatch.operators.frames import union_by_name
from beatwatch.schemas import EVENT_FIELDS, MESSAGE_COLUMNS, Table
from beatwatch.sources.stores import Target
from beatwatch.sources.tables import Source
from beatwatch.streaming.runner import (
    LARGE_STATE_SETTINGS,
    Batch,
    StreamJob,
    StreamOptions,
)
from beatwatch.workspace import cached

EVENT_DIGEST = Table(
    "event_digest", dict(message_id="bigint", line="string"), key=("message_id",)
)
VALID_EVENTS = Table(
    "valid_events",
    dict(
        message_id="bigint",
        arrived_at="timestamp",
        **dict.fromkeys(EVENT_FIELDS, "string"),
    ),
    key=ARRIVAL_ORDER,
)
QUARANTINE = Table(
    "quarantined_events",
    dict(MESSAGE_COLUMNS, status="string", case_number="string", district="string"),
    key=ARRIVAL_ORDER,
)
FIRST_REPORTS = Table(
    "first_reports",
    dict(
        case_number="string",
        message_id="bigint",
        arrived_at="timestamp",
        district="string",
        primary_type="string",
    ),
    key=ARRIVAL_ORDER,
)


def event_digest_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Consume the topic and write a line such as `[007] THEFT - JA123` for every JSON message.

    Lines are written to the text folder `event_digest_text`, and with their ids to `event_digest`.
    """
    job = StreamJob(spark, "event_digest", source, target, options)
    line_expr = """concat('[', coalesce(district, 'unknown'), '] ', coalesce(primary_type, 'unknown'),
                     ' - ', coalesce(case_number, 'None')) AS line"""

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as lines:
            job.files.deliver(
                "event_digest_text", lines.select("line"), batch.name, format="text"
            )
            job.store.append(EVENT_DIGEST, lines, batch.name)

    job.run(
        get_parseable_events(job.messages(), "primary_type").selectExpr(
            "message_id", line_expr
        ),
        write_batch,
    )
    return job.store.read(EVENT_DIGEST)


def validate_event_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Sort each message into `valid_events` or, with payload and fault, `quarantined_events`."""
    job = StreamJob(spark, "validation", source, target, options)

    def route_events(batch: Batch) -> None:
        with cached(batch.rows) as events:
            job.store.append(
                VALID_EVENTS, events.filter(F.col("status") == VALID), batch.name
            )
            job.store.append(
                QUARANTINE, events.filter(F.col("status") != VALID), batch.name
            )

    job.run(decode_events(job.messages(), *EVENT_FIELDS), route_events)
    valid_events = job.store.read(VALID_EVENTS).withColumn("status", F.lit(VALID))
    results = union_by_name([valid_events, job.store.read(QUARANTINE)])
    return results.select("message_id", "status", "case_number", "district")


def first_report_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Deduplicate by case number, writing each case's first valid message to `first_reports`.

    `dropDuplicates` would keep an arbitrary message within a micro-batch, so the state holds each
    case's earliest message instead. It is emitted in the micro-batch where the case first appears.
    """
    job = StreamJob(spark, "first_reports", source, target, options)
    events = job.in_order(lambda messages: get_valid_events(messages, "primary_type"))
    # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across retries.
    events = events.withColumn("batch", F.current_timestamp())
    cases = events.groupBy("case_number").agg(
        F.min(F.struct(*ARRIVAL_ORDER, "district", "primary_type")).alias("report"),
        F.expr("min(batch) = max(batch) AS is_new"),
    )
    reports = cases.filter("is_new").select("case_number", "report.*")
    job.run(
        reports,
        job.append_to(FIRST_REPORTS),
        mode="update",
        settings=LARGE_STATE_SETTINGS,
    )
    return job.store.read(FIRST_REPORTS)

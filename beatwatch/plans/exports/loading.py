"""Load raw export files as cleaned text, a table, or event messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwatch.operators.events import decode_events, event_payload
from beatwatch.operators.exports import clean_lines, export_records, find_rejected_files
from beatwatch.operators.joins import join_lookup
from beatwatch.schemas import EVENT_FIELDS, EXPORT_COLUMNS, Table
from beatwatch.sources import files
from beatwatch.sources.export_files import read_export_lines
from beatwatch.sources.stores import Store, Target, open_folder, open_store
from beatwatch.sources.tables import Source, locate_table
from beatwatch.sources.topics import FolderTopic, open_topic

log = logging.getLogger(__name__)

LOADED_INCIDENTS = Table(
    "incidents",
    dict(
        file_id="bigint",
        line_no="bigint",
        **dict.fromkeys(EXPORT_COLUMNS.values(), "string"),
    ),
)
REFUSED_FILES = Table("refused_files", dict(file_id="bigint", missing_columns="string"))
CLEANED_EXPORTS = "cleaned_exports"
MAX_LOGGED_REJECTIONS = 20


def clean_export_files(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Remove NUL bytes from export files, repair their encoding and write UTF-8 copies.

    Each file is written to the partition `cleaned_exports/file_id=N`. Reading its part files in
    name order gives the original line order. Large files are split into multiple parts and written
    in parallel. Returns every line with its detected encoding and the number of NUL bytes removed.
    """
    store = open_folder(spark, target)
    output_path = store.path(CLEANED_EXPORTS)
    if files.paths_overlap(
        spark, output_path, locate_table(spark, source, "export_lines")
    ):
        raise ValueError(f"Writing to {output_path} would change the raw exports")
    cleaned = clean_lines(read_export_lines(spark, source))
    sort_keys = ("file_id", "line_no")
    sorted_lines = (
        cleaned.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("file_id", "line")
    )
    with store.versions.replacing(CLEANED_EXPORTS) as folder:
        sorted_lines.write.partitionBy("file_id").text(folder)
    return cleaned


def load_incident_files(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Load export files with varying schemas into `incidents`, matching columns by name.

    A file missing any of the eight required columns is rejected entirely and recorded in
    `refused_files` with the missing column names. Values are kept as raw strings.
    """
    return load_exports(read_export_lines(spark, source), open_store(spark, target))


def load_exports(lines: DataFrame, store: Store) -> DataFrame:
    """Overwrite the `incidents` and `refused_files` tables and return the stored incidents."""
    missing_columns = F.array_join("missing_columns", ", ").alias("missing_columns")
    rejected_files = store.replace(
        REFUSED_FILES, find_rejected_files(lines).select("file_id", missing_columns)
    )
    for row in rejected_files.orderBy("file_id").take(MAX_LOGGED_REJECTIONS):
        log.warning(
            "Refused file %s, which lacks %s; refused_files lists all refusals", *row
        )
    return store.replace(
        LOADED_INCIDENTS, export_records(lines, complete_files_only=True)
    )


def publish_crime_events(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    topic: str | None = None,
) -> DataFrame:
    """Publish every record in the export files as a JSON event message.

    Validation is left to consumers. Messages are sent to `topic` (a folder or a `kafka://` URL),
    which defaults to `crime_events` in the target. Returns the published messages, decoded.

    All messages use the current timestamp as their arrival time. In a folder topic, ids follow file
    and line order. To detect bursts by event time, use `export_to_alerts_replay`.
    """
    destination = open_topic(
        spark, topic or open_folder(spark, target).path("crime_events")
    )
    last_id = destination.last_id() if isinstance(destination, FolderTopic) else 0
    lines = read_export_lines(spark, source)
    file_lengths = lines.groupBy("file_id").agg(F.max("line_no").alias("length"))
    preceding_lines = F.sum("length").over(Window.orderBy("file_id")) - F.col("length")
    offsets = file_lengths.select(
        "file_id", (preceding_lines + last_id).alias("offset")
    )
    records = join_lookup(
        export_records(lines, complete_files_only=False), offsets, ["file_id"]
    )
    messages = records.select(
        (F.col("offset") + F.col("line_no")).alias("message_id"),
        F.current_timestamp().alias("arrived_at"),
        event_payload().alias("payload"),
    )
    published = destination.publish(messages)
    print(f"Published {published.count()} messages")
    return decode_events(published, *EVENT_FIELDS).select(*EVENT_FIELDS)

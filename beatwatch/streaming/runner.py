"""Shared topic, checkpoint, trigger and micro-batch handling for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.operators.events import ARRIVAL_ORDER
from beatwatch.schemas import Table
from beatwatch.session import session_settings, use_utc
from beatwatch.sources import files
from beatwatch.sources.sorted_archive import stream_sorted_archive
from beatwatch.sources.step_state import Journal, BatchState
from beatwatch.sources.stores import FolderStore, Target, open_store
from beatwatch.sources.tables import Source, locate_table
from beatwatch.sources.topics import BATCH_MESSAGES, FolderTopic, open_topic

# State with a row per case exceeds executor heap memory, so use the RocksDB state store.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Options for running a streaming job.

    checkpoint: location of progress and state; defaults to a path inside the target folder.
    every_seconds: trigger interval; if set, run continuously instead of stopping once caught up.
    start_at_latest: on the first run, skip the messages already in the topic.
    batch_messages: maximum messages per micro-batch; a folder is read in whole files, by size.
    """

    checkpoint: str | None = None
    every_seconds: float | None = None
    start_at_latest: bool = False
    batch_messages: int = BATCH_MESSAGES

    @property
    def trigger(self) -> dict[str, object]:
        """The arguments for `DataStreamWriter.trigger`."""
        if self.every_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.every_seconds} seconds"}


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its `rows`, `number` and `name` are stable across retries."""

    rows: DataFrame
    number: int
    name: str


BatchHandler = Callable[[Batch], None]


class StreamJob:
    """A named streaming job that reads the event topic and writes to a store."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: Source,
        target: Target,
        options: StreamOptions,
    ):
        use_utc(spark)
        self.spark = spark
        self.name = name
        self.options = options
        address = locate_table(spark, source, "crime_events")
        self.topic = open_topic(
            spark, address, options.start_at_latest, options.batch_messages
        )
        self.store = open_store(spark, target)
        if options.checkpoint is None and not isinstance(self.store, FolderStore):
            raise ValueError(
                "A stream that writes to a database needs a checkpoint folder"
            )
        self.folder = options.checkpoint or self.files.path(f"_checkpoints/{name}")

    @property
    def files(self) -> FolderStore:
        """The store for file-only outputs. Raises ValueError if the target is not a folder."""
        if not isinstance(self.store, FolderStore):
            raise ValueError("This stream writes files, so its target must be a folder")
        return self.store

    def state(self, table: Table) -> BatchState:
        """Return state carried between micro-batches. It shares the checkpoint's lifetime."""
        return BatchState(self.spark, self.folder, table)

    def journal(self, table: Table, time_column: str) -> Journal:
        """Return a log of timestamped rows for later micro-batches, stored with the checkpoint."""
        return Journal(self.spark, self.folder, table, time_column)

    def append_to(self, table: Table) -> BatchHandler:
        """Return a handler that appends each micro-batch to a table exactly once."""
        return lambda batch: self.store.append(table, batch.rows, batch.name)

    def messages(self) -> DataFrame:
        """Read the topic as a stream, with no ordering guarantee."""
        return self._from_start(self.topic.subscribe())

    def in_order(
        self,
        decode: Callable[[DataFrame], DataFrame],
        order_by: Sequence[str] = ARRIVAL_ORDER,
    ) -> DataFrame:
        """Stream `decode(messages)` for jobs that need ordered input. `decode` must be stateless.

        A live topic delivers messages roughly in arrival order. An archive is sorted by `order_by`.
        """
        is_archive = (
            isinstance(self.topic, FolderTopic) and self.options.every_seconds is None
        )
        sorted_path = f"{self.folder}/sorted"
        run_mode = "archive" if is_archive else "live"
        marker_path = f"{self.folder}/kind"
        if (
            previous_mode := files.read_marker(self.spark, marker_path)
        ) and previous_mode != run_mode:
            raise ValueError(
                "A replay and a live run would count twice; use separate checkpoints"
            )
        if not previous_mode:
            files.write_marker(self.spark, marker_path, run_mode)
        if not is_archive:
            return decode(self.messages())

        def filter_and_decode(messages: DataFrame) -> DataFrame:
            return decode(self._from_start(messages))

        return stream_sorted_archive(
            self.topic,
            filter_and_decode,
            order_by,
            sorted_path,
            self.options.batch_messages,
        )

    def run(
        self,
        df: DataFrame,
        handler: BatchHandler,
        *,
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Call `handler` on each micro-batch until the topic is drained or the query is stopped."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query id survives restarts but changes with a new checkpoint, as batch ids reset.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(
                Batch(batch_df, batch_id, f"{self.name}-{query_id[:8]}-{batch_id:09d}")
            )

        writer = df.writeStream.foreachBatch(process_batch).trigger(
            **self.options.trigger
        )
        with session_settings(self.spark, settings or {}):
            query = writer.start(
                outputMode=mode, checkpointLocation=f"{self.folder}/query"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _from_start(self, messages: DataFrame) -> DataFrame:
        """With `start_at_latest`, skip messages already in a folder topic at the first run."""
        if not (self.options.start_at_latest and isinstance(self.topic, FolderTopic)):
            return messages
        marker_path = f"{self.folder}/start"
        position = F.expr("array(unix_micros(arrived_at), message_id)")
        if not files.read_marker(self.spark, marker_path):
            latest_position = self.topic.read().agg(F.max(position)).first()[0] or []
            files.write_marker(self.spark, marker_path, str(latest_position))
        start_position = F.from_json(
            F.lit(files.read_marker(self.spark, marker_path)), "array<bigint>"
        )
        return messages.filter(position > start_position)

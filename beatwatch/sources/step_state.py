"""State shared across micro-batches, stored as plain Parquet tables in the checkpoint location.

Batch IDs are consecutive and start at 0. Each batch reads only state from earlier batches and
writes to its own folder, so the latest batch is always safe to retry.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.schemas import Table
from beatwatch.sources import files


class BatchState:
    """A small state table, such as one row per district, passed from each batch to the next."""

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        self.spark = spark
        self.folder = f"{folder}/{table.name}"
        self.table = table

    def before(self, batch_id: int) -> DataFrame:
        """Return the state saved by the previous batch, or an empty DataFrame for batch 0."""
        return self._read(batch_id - 1) if batch_id else self.table.empty(self.spark)

    def save(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Save the state for `batch_id` and read it back from storage."""
        self.table.conform(df).write.parquet(self._slot(batch_id), mode="overwrite")
        return self._read(batch_id)

    def _slot(self, batch_id: int) -> str:
        return f"{self.folder}/slot-{batch_id % 2}"

    def _read(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.table.ddl).parquet(self._slot(batch_id))


class JournalEntry(NamedTuple):
    """A batch's stored rows and their minimum and maximum timestamps in microseconds, if any."""

    rows: DataFrame
    first: int | None
    last: int | None


class Journal:
    """An append-only log of timestamped rows that batches query by time range.

    For a topic in arrival order, the range covers only the end of the previous batch, and older
    rows are skipped. A late message extends the lookback as far as needed, so late data never has
    to be dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: Table, time_column: str
    ):
        self.spark = spark
        self.folder = f"{folder}/{table.name}"
        self.table = table
        self.time = time_column

    def add(self, batch_id: int, df: DataFrame) -> JournalEntry:
        """Write the rows for `batch_id` and record the high-water mark across all batches so far."""
        self.table.conform(df).write.parquet(self._slot(batch_id), mode="overwrite")
        df = self._read([batch_id])
        micros = F.unix_micros(self.time)
        min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).first()
        high_water_marks = {max_micros, self._reached(batch_id - 1)} - {None}
        files.write_marker(
            self.spark,
            f"{self._slot(batch_id)}/_reached",
            str(max(high_water_marks, default="")),
        )
        return JournalEntry(df, min_micros, max_micros)

    def before(
        self, batch_id: int, start_micros: int, end_micros: int | None = None
    ) -> DataFrame | None:
        """Return rows from earlier batches between `start_micros` and `end_micros`, inclusive.

        Returns None if no earlier batch has a timestamp at or after `start_micros`.
        """
        first_batch_id = batch_id
        while (
            high_water_mark := self._reached(first_batch_id - 1)
        ) is not None and high_water_mark >= start_micros:
            first_batch_id -= 1
        if first_batch_id == batch_id:
            return None
        df = self._read(range(first_batch_id, batch_id)).filter(
            f"{self.time} >= timestamp_micros({start_micros}L)"
        )
        return (
            df
            if end_micros is None
            else df.filter(f"{self.time} <= timestamp_micros({end_micros}L)")
        )

    def _reached(self, batch_id: int) -> int | None:
        marker_text = files.read_marker(self.spark, f"{self._slot(batch_id)}/_reached")
        return int(marker_text) if marker_text else None

    def _slot(self, batch_id: int) -> str:
        return f"{self.folder}/batch-{batch_id:09d}"

    def _read(self, batch_ids: range | list[int]) -> DataFrame:
        return self.spark.read.schema(self.table.ddl).parquet(
            *map(self._slot, batch_ids)
        )

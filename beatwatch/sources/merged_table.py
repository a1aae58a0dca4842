"""Upserts into a plain Parquet table partitioned by `period`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwatch.schemas import Table
from beatwatch.sources import files
from beatwatch.sources.versions import FolderVersions

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# SQL templates that derive the partition value from a column.
BY_YEAR, BY_MONTH, BY_DAY = (
    f"date_format({{}}, '{f}')" for f in ("yyyy", "yyyyMM", "yyyyMMdd")
)
HASH_PARTITION_EXPR = "pmod(xxhash64({}), 16)"

ID_RANGE_BITS = 6


class MergedTable:
    """A keyed table whose merges rewrite only the affected partitions.

    Merged partitions are written once to a staging folder, which is recorded in a pending marker
    before they are committed. If a commit is interrupted, the next merge completes it first, so no
    partition is lost. The partition value is derived from `column`. If `column` is not part of the
    primary key, the key must be a single integer ID.
    """

    def __init__(
        self,
        versions: FolderVersions,
        table: Table,
        column: str,
        partition_template: str = BY_MONTH,
    ):
        self.spark = versions.spark
        self.versions = versions
        self.table = table
        self.column = column
        self.period = (
            F.expr(partition_template.format(column)).cast("int").alias("period")
        )
        self.path = versions.path(table.name)
        self.pending_note = versions.path(f"_merging/{table.name}.pending")

    def read(self) -> DataFrame:
        """Read the current table, including the `period` partition column."""
        if not files.exists(self.spark, self.path):
            return self.table.empty(self.spark).select("*", self.period)
        return self.spark.read.schema(f"{self.table.ddl}, period int").parquet(
            self.path
        )

    def merge(self, updates_df: DataFrame, merge_fn: MergeFunction) -> list[int]:
        """Overwrite the affected partitions with `merge_fn(existing_df, updates_df)`.

        Returns the affected partition values. The merge is idempotent as long as `merge_fn` gives
        the same result when updates are reapplied.
        """
        if pending_staging_dir := files.read_marker(self.spark, self.pending_note):
            self._move_in(pending_staging_dir)
        affected_partitions = []
        existing_df = self.table.empty(self.spark)
        if files.exists(self.spark, self.path):
            if not (affected_partitions := self._touched_periods(updates_df)):
                return []
            existing_df = (
                self.read()
                .filter(F.col("period").isin(affected_partitions))
                .drop("period")
            )

        merged_df = self.table.conform(merge_fn(existing_df, updates_df)).select(
            "*", self.period
        )
        rebalanced_df = merged_df.hint("rebalance", "period")
        sorted_df = rebalanced_df.sortWithinPartitions("period", *self.table.key)
        staging_dir = self.versions.staging()
        staging_path = self.versions.path(staging_dir)
        sorted_df.write.parquet(staging_path, partitionBy="period")
        written_partitions = set(self._periods_in(staging_dir))
        for empty_partition in set(affected_partitions) - written_partitions:
            self.table.empty(self.spark).write.parquet(
                f"{staging_path}/period={empty_partition}"
            )
        files.write_marker(self.spark, self.pending_note, staging_dir)
        self._move_in(staging_dir)
        self.versions.release(staging_dir)
        return sorted(written_partitions.union(affected_partitions))

    def _touched_periods(self, updates_df: DataFrame) -> list[int]:
        partitions_df = updates_df.select(self.period)
        if self.column not in self.table.key:
            ids_df = updates_df.select(*self.table.key).distinct()
            matched_df = (
                self.read()
                .filter(_build_id_range_filter(ids_df))
                .join(ids_df, ids_df.columns, "left_semi")
            )
            partitions_df = partitions_df.union(matched_df.select("period"))
        return [row.period for row in partitions_df.distinct().collect()]

    def _periods_in(self, staging_dir: str) -> list[int]:
        partition_paths = files.glob_paths(
            self.spark, self.versions.path(staging_dir), "period=*"
        )
        return [int(path.rpartition("=")[2]) for path in partition_paths]

    def _move_in(self, staging_dir: str) -> None:
        for period in self._periods_in(staging_dir):
            self.versions.switch(
                f"{staging_dir}/period={period}", f"{self.table.name}/period={period}"
            )
        files.write_marker(self.spark, self.pending_note, "")


def _build_id_range_filter(ids_df: DataFrame) -> Column:
    """Build a predicate of up to a few dozen ranges covering all IDs, to enable data skipping."""
    id_column = F.col(ids_df.columns[0])
    min_id, max_id = ids_df.agg(F.min(id_column), F.max(id_column)).first()
    bucket = F.shiftright(
        id_column, max(((max_id or 0) - (min_id or 0)).bit_length() - ID_RANGE_BITS, 0)
    )
    condition = F.lit(False)
    for _, bucket_min, bucket_max in (
        ids_df.groupBy(bucket).agg(F.min(id_column), F.max(id_column)).collect()
    ):
        condition |= id_column.between(bucket_min, bucket_max)
    return condition

"""Replay an unordered topic archive as a stream in arrival order."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from beatwatch.sources import files
from beatwatch.sources.topics import FolderTopic
from beatwatch.workspace import cached

MAX_ROWS_PER_FILE = 1_000_000


def stream_sorted_archive(
    archive: FolderTopic,
    decode: Callable[[DataFrame], DataFrame],
    sort_columns: Sequence[str],
    folder: str,
    max_batch_rows: int,
) -> DataFrame:
    """Sort new archive files into `folder` and stream the result in size-limited micro-batches.

    The sort runs as one job regardless of archive size and shuffles only the columns returned by
    `decode`. Spark's file source then reads a fixed number of files per trigger, oldest first.
    """
    spark = archive.spark
    rows_per_file = min(max_batch_rows, MAX_ROWS_PER_FILE)
    messages_df = archive.read()
    run_paths = files.list_complete_subfolders(spark, f"{folder}/runs")
    processed_files = {
        uri
        for run_path in run_paths
        for uri in files.read_marker(spark, f"{run_path}.inputs").splitlines()
    }
    if new_files := sorted(set(messages_df.inputFiles()) - processed_files):
        run_path = f"{folder}/runs/{len(run_paths):06d}"
        files.write_marker(spark, f"{run_path}.inputs", "\n".join(new_files))
        input_paths = (files.escape_glob(unquote(uri)) for uri in new_files)
        with cached(
            decode(spark.read.schema(messages_df.schema).parquet(*input_paths))
        ) as decoded_df:
            writer = decoded_df.orderBy(*sort_columns).write.option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.parquet(run_path, mode="overwrite")

    _move_files_in_order(
        spark,
        files.list_complete_subfolders(spark, f"{folder}/runs"),
        f"{folder}/ready",
    )
    reader = spark.readStream.schema(decode(messages_df).schema)
    reader = reader.option("maxFilesPerTrigger", max_batch_rows // rows_per_file)
    return reader.parquet(f"{files.escape_glob(folder)}/ready/*.parquet")


def _move_files_in_order(
    spark: SparkSession, run_paths: Sequence[str], ready_dir: str
) -> None:
    """Move sorted files to `ready_dir` sequentially, with strictly increasing modification times."""
    mtime_ms = 0
    for run_path in run_paths:
        for path in sorted(
            files.glob_paths(spark, run_path, "part-*"), key=_task_and_file_number
        ):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 10**6)
            files.set_modification_time(spark, path, mtime_ms)
            files.move(spark, path, f"{ready_dir}/{path.rpartition('/')[2]}")


def _task_and_file_number(path: str) -> tuple[int, ...]:
    return tuple(
        map(int, re.search(r"/part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*$", path).groups())
    )

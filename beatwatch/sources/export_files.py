"""Read raw incident exports as one row per line: `file_id`, `line_no` and binary `raw_line`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.operators.running import with_row_number
from beatwatch.session import use_utc
from beatwatch.sources.tables import Source, is_csv, locate_table, read_table


def read_export_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source's `export_lines` from either a table of lines or raw CSV files."""
    location = locate_table(spark, source, "export_lines")
    if is_csv(location):
        return read_export_files(spark, location)
    return read_table(spark, source, "export_lines")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Split files of any size and encoding into numbered lines, preserving the raw bytes.

    `file_id` is a hash of the file path, so it is stable across runs.
    """
    use_utc(spark)
    lines_df = spark.read.text(path).select(
        F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 1).alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").cast("binary").alias("raw_line"),
    )
    numbered_df = with_row_number(
        lines_df, ["file_id"], ["split_start", "read_order"], "line_no"
    )
    return numbered_df.select("file_id", "line_no", "raw_line")

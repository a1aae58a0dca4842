"""Profiling and data quality checks for export files before they are loaded.

Both jobs aggregate each file to a few rows before comparing them with its header, which avoids
joining the header to every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwatch.functions.csv_text import field_text, split_fields
from beatwatch.operators.exports import clean_lines, parse_header, missing_columns
from beatwatch.sources.export_files import read_export_lines
from beatwatch.sources.tables import Source


def export_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count populated and null values in each column of each export file."""
    lines = clean_lines(read_export_lines(spark, source)).filter("line <> ''")
    fields = lines.select(
        "file_id", "line_no", F.posexplode(split_fields("line")).alias("index", "field")
    )
    column_stats = fields.groupBy("file_id", "index").agg(
        F.expr("count_if(line_no > 1) AS present"),
        F.expr(
            """count_if(line_no > 1 AND field NOT IN ('', '"', '""')) AS filled_values"""
        ),
    )
    # Every line has a first field, so the maximum `present` count is the number of data lines.
    data_line_count = F.max("present").over(Window.partitionBy("file_id"))
    counts = column_stats.withColumn(
        "null_values", data_line_count - F.col("filled_values")
    )
    headers = fields.filter("line_no = 1").withColumn(
        "header_name", field_text("field")
    )
    return headers.join(counts, ["file_id", "index"]).selectExpr(
        "file_id",
        "index + 1 AS position",
        "header_name",
        "replace(header_name, ' ', '_') AS column_name",
        "filled_values",
        "null_values",
    )


def export_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit export files for malformed lines, encoding errors, duplicates and missing columns."""
    lines = clean_lines(read_export_lines(spark, source))
    distinct_lines = lines.groupBy(
        "file_id", F.expr("line_no = 1 AS is_header"), "line"
    ).agg(
        F.expr("count(*) AS lines"),
        F.expr("count_if(nul_bytes > 0) AS nul_lines"),
        F.expr("count_if(encoding = 'latin-1') AS latin1_lines"),
    )
    field_count = F.when(F.col("line") == "", 0).otherwise(F.size(split_fields("line")))
    header = F.when(F.col("is_header"), F.col("line"))
    line_stats = distinct_lines.groupBy(
        "file_id", header.alias("header"), field_count.alias("width")
    ).agg(
        *(F.sum(name).alias(name) for name in ("lines", "nul_lines", "latin1_lines")),
        F.expr("sum(lines - 1) AS repeats"),
    )
    with_header_width = line_stats.selectExpr(
        "*",
        "header IS NULL AND width > 0 AS is_data",
        "max(if(header IS NULL, 0, width)) OVER (PARTITION BY file_id) AS header_width",
    )
    audits = with_header_width.groupBy("file_id").agg(
        F.expr("sum(if(is_data, lines, 0)) AS data_lines"),
        F.expr("sum(if(header IS NULL AND width = 0, lines, 0)) AS empty_lines"),
        F.expr("sum(nul_lines) AS nul_lines"),
        F.expr("sum(latin1_lines) AS latin1_lines"),
        F.expr("sum(if(is_data AND width < header_width, lines, 0)) AS short_lines"),
        F.expr("sum(if(is_data AND width > header_width, lines, 0)) AS long_lines"),
        F.expr("sum(if(is_data, repeats, 0)) AS repeated_lines"),
        F.expr("max(header) AS header"),
    )
    missing = missing_columns(parse_header("header"))
    return audits.withColumn("missing_columns", missing).drop("header")

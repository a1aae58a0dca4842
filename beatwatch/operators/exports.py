"""Parse the raw lines of incident exports into records, for files of any layout and size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwatch.functions.csv_text import field_text, parse_field, split_fields
from beatwatch.operators.frames import with_columns_no_pushdown
from beatwatch.operators.joins import join_lookup
from beatwatch.schemas import EXPORT_COLUMNS


def clean_lines(lines: DataFrame) -> DataFrame:
    """Strip NUL bytes from each line and decode it as UTF-8, falling back to Latin-1."""
    stripped = lines.selectExpr(
        "*", r"replace(CAST(raw_line AS string), '\0', '') AS stripped"
    )
    return with_columns_no_pushdown(
        stripped,
        line=F.expr(
            "coalesce(try_validate_utf8(stripped), decode(CAST(stripped AS binary), 'ISO-8859-1'))"
        ),
        encoding=F.expr("if(is_valid_utf8(stripped), 'utf-8', 'latin-1')"),
        nul_bytes=F.expr("octet_length(raw_line) - octet_length(stripped)"),
    ).select("file_id", "line_no", "line", "encoding", "nul_bytes")


def parse_header(line: Column | str) -> Column:
    """Parse a header line into an array of column names."""
    return F.transform(split_fields(line), field_text)


def missing_columns(header_names: Column | str) -> Column:
    """Return the expected columns missing from a header, or all of them if there is no header."""
    expected = F.lit(list(EXPORT_COLUMNS))
    return F.coalesce(F.array_except(expected, header_names), expected)


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return `file_id` and the header's column `names` for every file that has a first line."""
    headers = clean_lines(lines.filter("line_no = 1"))
    return with_columns_no_pushdown(headers, names=parse_header("line")).select(
        "file_id", "names"
    )


def find_rejected_files(lines: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded, each with its `missing_columns`."""
    files = (
        lines.select("file_id")
        .distinct()
        .join(get_file_headers(lines), "file_id", "left")
    )
    checked = files.select("file_id", missing_columns("names").alias("missing_columns"))
    return checked.filter("size(missing_columns) > 0")


def export_records(lines: DataFrame, *, complete_files_only: bool) -> DataFrame:
    """Parse each non-empty data line into the eight expected columns, resolved by header name.

    Empty and missing fields are null. A file that lacks an expected column is skipped if
    `complete_files_only` is set, and otherwise gets nulls in that column.
    """
    headers = get_file_headers(lines)
    if complete_files_only:
        headers = headers.filter(F.size(missing_columns("names")) == 0)
    column_indices = headers.selectExpr(
        "file_id",
        *(
            f"int(array_position(names, '{header_name}')) - 1 AS {column}"
            for header_name, column in EXPORT_COLUMNS.items()
        ),
    )
    how = "inner" if complete_files_only else "left"
    data_lines = clean_lines(lines.filter("line_no > 1")).filter("line <> ''")
    columns = EXPORT_COLUMNS.values()
    return (
        join_lookup(data_lines, column_indices, ["file_id"], how)
        .withColumn("fields", split_fields("line"))
        .selectExpr(
            "file_id",
            "line_no",
            *(f"get(fields, {name}) AS {name}" for name in columns),
        )
        .withColumns({name: parse_field(name) for name in columns})
    )

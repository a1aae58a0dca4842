"""Locate and read a job's input tables.

A job's `source` is a folder that holds each table under its name, as `incidents.parquet`,
`incidents.csv` or a Parquet folder `incidents`; or a database URL; or a mapping from table names to
their locations, in which the key `*` gives the default folder or database for unlisted tables.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatwatch.functions.json_text import to_json_document
from beatwatch.schemas import ALERT_LOGS, ALERTS
from beatwatch.session import use_utc
from beatwatch.sources import files
from beatwatch.sources.stores import JdbcStore, open_database

Source = str | os.PathLike | Mapping[str, str]

# Data types of the non-string input columns, shared by all tables.
_TYPED_COLUMNS = {
    "incident_id": "bigint",
    "exported_at": "timestamp",
    "message_id": "bigint",
    "arrived_at": "timestamp",
    "partition_id": "bigint",
    "fetched_at": "timestamp",
    "alert_id": "bigint",
    "raised_at": "timestamp",
    "event_count": "int",
    "threshold": "int",
}

# Column names used by CSV exports and legacy alert databases, mapped to their canonical names.
_COLUMN_ALIASES = {
    "incidents": {"id": "incident_id"},
    "stored_alerts": {"id": "alert_id", "timestamp": "raised_at"},
}

# Aliases for inputs that another job writes under a different name, so its target can be a source.
_TABLE_ALIASES = {"stored_alerts": ALERTS.name}


def locate_table(spark: SparkSession, source: Source, name: str) -> str:
    """Return the path or URL of the input table `name`."""
    if isinstance(source, Mapping):
        if name in source:
            return os.fspath(source[name])
        if "*" not in source:
            raise FileNotFoundError(
                f"The source names no location for the table {name}"
            )
        source = source["*"]
    root = os.fspath(source).rstrip("/")
    if open_database(spark, root):
        return root
    for candidate in (
        f"{name}.parquet",
        f"{name}.csv",
        name,
        _TABLE_ALIASES.get(name, name),
    ):
        if files.exists(spark, f"{root}/{candidate}"):
            return f"{root}/{candidate}"
    raise FileNotFoundError(f"There is no table {name} in {root}")


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read all columns of an input table and normalize their names and types."""
    use_utc(spark)
    location = locate_table(spark, source, name)
    if database := open_database(spark, location):
        df = database.load(_TABLE_ALIASES.get(name, name))
    elif is_csv(location):
        df = read_csv(spark, location)
    else:
        df = spark.read.parquet(location)
    return normalize_input(df, name)


def normalize_input(df: DataFrame, name: str) -> DataFrame:
    """Apply the canonical column names and types of the input table `name`."""
    df = _normalize_column_names(df, name)
    return _with_document_json(df) if name == ALERT_LOGS.name else _cast_columns(df)


def resolve_jdbc_table(
    spark: SparkSession, source: Source, name: str
) -> tuple[JdbcStore | None, str]:
    """Return an input table's JDBC store (None if it has none) and its name in the database."""
    database = open_database(spark, locate_table(spark, source, name))
    return database if isinstance(database, JdbcStore) else None, _TABLE_ALIASES.get(
        name, name
    )


def count_rows(spark: SparkSession, source: Source, name: str) -> int:
    """Count the rows of an input table, pushing the count down for JDBC sources."""
    database, table = resolve_jdbc_table(spark, source, name)
    if database:
        return database.select(f"count(*) AS total FROM {table}").first()[0]
    return read_table(spark, source, name).count()


def is_csv(location: str) -> bool:
    """Return whether a file, folder or glob pattern should be read as CSV rather than Parquet."""
    return location.rstrip("/").lower().endswith((".csv", ".csv.gz", ".csv.bz2"))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as strings, with empty fields as null and spaces in column names as `_`.

    All files must share a header; a mismatch raises an error instead of matching by position.
    Use `beatwatch.sources.export_files` for exports with mixed schemas.
    """
    df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    return df.toDF(*(column.replace(" ", "_") for column in df.columns))


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the required columns by name, raising a ValueError that lists any missing ones."""
    columns = list(columns)
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"The input lacks the declared columns {', '.join(missing)}")
    return df.select(*columns)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a model's centres."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _normalize_column_names(df: DataFrame, table: str) -> DataFrame:
    normalized = [column.lower().replace(" ", "_") for column in df.columns]
    aliases = {"date": "date_text", **_COLUMN_ALIASES.get(table, {})}
    renames = {
        alias: canonical
        for alias, canonical in aliases.items()
        if canonical not in normalized
    }
    names = [renames.get(name, name) for name in normalized]
    return df if names == df.columns else df.toDF(*names)


def _with_document_json(df: DataFrame) -> DataFrame:
    """Add a `log_id` and a JSON `doc` column to log documents stored as separate fields."""
    fields = [
        f"`{column}`" for column in df.columns if column not in ("_id", "log_id", "doc")
    ]
    ids = [
        F.col(column).cast("string")
        for column in ("log_id", "_id")
        if column in df.columns
    ]
    if not fields:
        return df
    doc = F.coalesce(*{"doc"}.intersection(df.columns), to_json_document(*fields))
    return df.withColumns(dict(log_id=F.coalesce(*ids, F.md5(doc)), doc=doc))


def _cast_columns(df: DataFrame) -> DataFrame:
    casts = {
        column: F.expr(f"CAST({column} AS {_TYPED_COLUMNS[column]})")
        for column, dtype in df.dtypes
        if _TYPED_COLUMNS.get(column, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df

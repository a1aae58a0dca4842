"""Table storage backends: a folder of Parquet tables, a SQL database or MongoDB.

All writes are idempotent, so an interrupted job can simply be rerun.
"""

from __future__ import annotations

import dataclasses
import os
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from beatwatch.schemas import Table
from beatwatch.sources import files
from beatwatch.sources.merged_table import (
    BY_DAY,
    HASH_PARTITION_EXPR,
    BY_MONTH,
    MergedTable,
)
from beatwatch.sources.versions import FolderVersions
from beatwatch.workspace import checkpoint, new_temp_path

# Some databases cannot compare their unbounded text type, which Spark would use for keys too.
TEXT_KEY_SQL_TYPE = "VARCHAR(4000)"


class SchemaMismatchError(ValueError):
    """A stored table's columns do not match the schema that a job expects."""


class Store(ABC):
    """A storage backend for tables with fixed schemas."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""

    @abstractmethod
    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back. If computing `df` fails, the old data is kept."""

    @abstractmethod
    def append(self, table: Table, df: DataFrame, batch_name: str) -> None:
        """Append a named batch. Appending the same batch again adds no rows."""

    @abstractmethod
    def upsert(self, table: Table, changes: DataFrame) -> None:
        """Delete rows matching the keys in `changes`, then insert changes not marked `deleted`."""

    def insert_missing(self, table: Table, df: DataFrame) -> None:
        """Insert the rows of `df` whose key is not yet in the table."""
        new_rows = _exclude_existing_keys(
            table.conform(df), self.read(table), table.key
        )
        self.append(table, new_rows, f"insert-{uuid.uuid4().hex[:12]}")

    def summary(self, table: Table, column: str) -> tuple[int, object]:
        """Return the table's row count and the maximum value of `column`."""
        return tuple(self.read(table).agg(F.count("*"), F.max(column)).first())


class FolderStore(Store):
    """One Parquet folder per table, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root.rstrip("/")
        self.versions = FolderVersions(spark, self.root)

    def path(self, name: str) -> str:
        """Return the path of a table or other output in this store."""
        return self.versions.path(name)

    def read(self, table: Table) -> DataFrame:
        if (folder := self.versions.newest(table.name)) is None:
            return table.empty(self.spark)
        _validate_schema(table, self._stored_columns(folder) or table.columns)
        return self.read_folder(table, folder)

    def read_folder(self, table: Table, folder: str) -> DataFrame:
        """Read all files under `folder` with the table's schema, without validating it."""
        return self.spark.read.schema(table.ddl).parquet(
            folder, recursiveFileLookup=True
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Write to a staging folder, then swap it into place."""
        with self.versions.replacing(table.name) as staging_path:
            table.conform(df).write.parquet(staging_path)
        return self.read_folder(table, self.path(table.name))

    def append(self, table: Table, df: DataFrame, batch_name: str) -> None:
        self.deliver(table.name, table.conform(df), batch_name)

    def upsert(self, table: Table, changes: DataFrame) -> None:
        def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
            unchanged = _exclude_existing_keys(existing, changes, table.key)
            return unchanged.unionByName(table.conform(changes.filter("NOT deleted")))

        partition_expr = (
            BY_DAY
            if table.columns[table.key[0]] == "timestamp"
            else HASH_PARTITION_EXPR
        )
        self.merged(table, table.key[0], partition_expr).merge(changes, apply_changes)

    def merged(
        self, table: Table, column: str, partition_expr: str = BY_MONTH
    ) -> MergedTable:
        """Return a `MergedTable` in this store, partitioned by `partition_expr` over `column`."""
        return MergedTable(self.versions, table, column, partition_expr)

    def deliver(
        self, name: str, df: DataFrame, batch_name: str, **options: str | int
    ) -> str:
        """Write a batch to its own subfolder, unless already committed, and return the path."""
        folder = f"{self.path(name)}/delivery={batch_name}"
        if files.is_complete(self.spark, folder):
            # Evaluate the batch anyway: a stateful stream commits state as its rows are computed.
            df.write.save(format="noop", mode="overwrite")
        else:
            df.write.format("parquet").save(folder, mode="overwrite", **options)
        return folder

    def _stored_columns(self, folder: str) -> list[str]:
        try:
            return self.spark.read.parquet(folder, recursiveFileLookup=True).columns
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return []


class JdbcStore(Store):
    """Tables in a database such as PostgreSQL. Pass credentials in the URL or `options`."""

    def __init__(self, spark: SparkSession, url: str, **options: str):
        super().__init__(spark)
        self.options = {
            "url": url,
            "numPartitions": "16",
            "fetchsize": "10000",
            **options,
        }

    def select(self, query: str) -> DataFrame:
        """Push `SELECT query` down to the database and read the result as a single partition."""
        return self.spark.read.load(
            format="jdbc", query=f"SELECT {query}", **self.options
        )

    def load(self, name: str) -> DataFrame:
        """Read a table as is, partitioned on its first non-constant integer or timestamp column."""
        unpartitioned = self.spark.read.load(
            format="jdbc", dbtable=name, **self.options
        )
        for column, dtype in unpartitioned.dtypes:
            if dtype in ("int", "bigint", "timestamp"):
                bounds = self.select(
                    f'min("{column}") AS low, max("{column}") AS high FROM {name}'
                )
                low, high = bounds.selectExpr("string(low)", "string(high)").first()
                if low != high:
                    partition_options = dict(
                        partitionColumn=column, lowerBound=low, upperBound=high
                    )
                    return self.spark.read.load(
                        None, "jdbc", dbtable=name, **partition_options | self.options
                    )
        return unpartitioned

    def read(self, table: Table) -> DataFrame:
        self._stored_names(table)
        return table.conform(self.load(table.name))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Write to a staging table, then swap it into place in a single transaction."""
        staging = self._stage(table, table.conform(df))
        self._writer(table, table.empty(self.spark)).save(mode="ignore")
        is_derby = self.options["url"].startswith("jdbc:derby")
        rename_sql = (
            f"RENAME TABLE {staging}" if is_derby else f"ALTER TABLE {staging} RENAME"
        )
        self.execute(f"DROP TABLE {table.name}", f"{rename_sql} TO {table.name}")
        return self.read(table)

    def append(self, table: Table, df: DataFrame, batch_name: str) -> None:
        self.insert_missing(table, df)

    def upsert(self, table: Table, changes: DataFrame) -> None:
        db_columns = self._stored_names(table)
        change_table = Table(table.name, dict(table.columns, deleted="boolean"))
        staging = self._stage(change_table, change_table.conform(changes))
        source_exprs = {column: f'{staging}."{column}"' for column in table.columns}
        source_exprs |= {
            key: f"CAST({source_exprs[key]} AS {TEXT_KEY_SQL_TYPE})"
            for key in _string_key_columns(table)
        }
        key_pairs = (
            (f'{table.name}."{db_columns[key]}"', source_exprs[key])
            for key in table.key
        )
        keys_match = " AND ".join(
            f"({a} = {b} OR {a} IS NULL AND {b} IS NULL)" for a, b in key_pairs
        )
        insert_columns = ", ".join(f'"{db_columns[column]}"' for column in source_exprs)
        select_list = ", ".join(source_exprs.values())
        self.execute(
            f"DELETE FROM {table.name} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {keys_match})",
            f'INSERT INTO {table.name} ({insert_columns}) SELECT {select_list} FROM {staging} WHERE NOT "deleted"',
            f"DROP TABLE {staging}",
        )

    def insert_missing(self, table: Table, df: DataFrame) -> None:
        df = checkpoint(table.conform(df))
        # The leading key column increases over time, so the range filter reads only recent rows.
        leading_key = F.col(table.key[0])
        low, high = df.agg(F.min(leading_key), F.max(leading_key)).first()
        existing = self.read(table).filter(
            leading_key.between(low, high) | leading_key.isNull()
        )
        self._writer(
            table, checkpoint(_exclude_existing_keys(df, existing, table.key))
        ).save(mode="append")

    def summary(self, table: Table, column: str) -> tuple[int, object]:
        max_expr = f'max("{self._stored_names(table)[column]}") AS high'
        return tuple(
            self.select(f"count(*) AS total, {max_expr} FROM {table.name}").first()
        )

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.options)
        connection = java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _stored_names(self, table: Table) -> dict[str, str]:
        """Map lowercase column names to database names. Creates the table if it is missing."""
        self._writer(table, table.empty(self.spark)).save(mode="ignore")
        columns = self.select(f"* FROM {table.name}").columns
        _validate_schema(table, columns)
        return {column.lower(): column for column in columns}

    def _stage(self, table: Table, df: DataFrame) -> str:
        staging = dataclasses.replace(table, name=f"{table.name}_next")
        self._writer(staging, df).save(mode="overwrite")
        return staging.name

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(dbtable=table.name, **self.options)
        key_types = [f"{key} {TEXT_KEY_SQL_TYPE}" for key in _string_key_columns(table)]
        return (
            writer.option("createTableColumnTypes", ", ".join(key_types))
            if key_types
            else writer
        )


class MongoStore(Store):
    """Collections in the MongoDB database at a URI, accessed through the Spark connector."""

    FORMAT = "mongodb"

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark)
        self.options = {"format": self.FORMAT, "connection.uri": uri}

    def load(self, name: str) -> DataFrame:
        """Read a collection with an inferred schema."""
        return self.spark.read.load(collection=name, **self.options)

    def read(self, table: Table) -> DataFrame:
        # A field may be a number in one document and a string in another.
        read_types = {
            name: "string" if dtype == "int" else dtype
            for name, dtype in table.columns.items()
        }
        schema = dataclasses.replace(table, columns=read_types).ddl
        df = self.spark.read.load(schema=schema, collection=table.name, **self.options)
        return df.select(
            *(F.col(name).try_cast(dtype) for name, dtype in table.columns.items())
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Materialize `df` before overwriting, as the connector cannot swap collections."""
        writer = checkpoint(table.conform(df)).write
        writer.save(mode="overwrite", collection=table.name, **self.options)
        return self.read(table)

    def append(self, table: Table, df: DataFrame, batch_name: str) -> None:
        # The connector upserts on these fields, replacing any matching document.
        writer = table.conform(df).write.option("idFieldList", ",".join(table.key))
        writer.save(mode="append", collection=table.name, **self.options)

    def upsert(self, table: Table, changes: DataFrame) -> None:
        """Apply changes. Deletes rewrite the collection, as the connector cannot delete by key."""
        upserts = changes.filter("NOT deleted")
        deletes = _exclude_existing_keys(changes, upserts, table.key)
        if not deletes.isEmpty():
            self.replace(
                table, _exclude_existing_keys(self.read(table), deletes, table.key)
            )
        self.append(table, upserts, "upsert")


STORES_BY_SCHEME = {"jdbc": JdbcStore, "mongodb": MongoStore, "mongodb+srv": MongoStore}

Target = str | os.PathLike | Store | None


def open_store(spark: SparkSession, target: Target) -> Store:
    """Open the store at a path or database URL, defaulting to a new shared temporary folder."""
    if isinstance(target, Store):
        return target
    location = new_temp_path(spark, "output") if target is None else os.fspath(target)
    return open_database(spark, location) or FolderStore(spark, location)


def open_database(spark: SparkSession, location: str) -> JdbcStore | MongoStore | None:
    """Open the database at a URL, or return None if the location is a path."""
    store_class = STORES_BY_SCHEME.get(urlsplit(location).scheme)
    return store_class(spark, location) if store_class else None


def open_folder(spark: SparkSession, target: Target) -> FolderStore:
    """Like `open_store`, but require a folder, for jobs that only support file output."""
    store = open_store(spark, target)
    if not isinstance(store, FolderStore):
        raise ValueError("This job writes files, so its target must be a folder")
    return store


def _string_key_columns(table: Table) -> list[str]:
    return [key for key in table.key if table.columns[key] == "string"]


def _validate_schema(table: Table, stored_columns: Iterable[str]) -> None:
    present_or_optional = {
        *(column.lower() for column in stored_columns),
        *table.optional,
    }
    if missing := [
        column for column in table.columns if column not in present_or_optional
    ]:
        raise SchemaMismatchError(
            f"The stored table {table.name} lacks {', '.join(missing)}: a job wrote it in another "
            "shape. Rebuild it, or give that job a target of its own"
        )


def _exclude_existing_keys(
    df: DataFrame, existing: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    keys_match = F.expr(
        " AND ".join(f"offered.{column} <=> held.{column}" for column in key)
    )
    return df.alias("offered").join(
        existing.select(*key).alias("held"), keys_match, "left_anti"
    )

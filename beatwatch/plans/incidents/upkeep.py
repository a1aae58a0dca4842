"""Incrementally update tables as new exports add and revise incidents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.functions.fields import calendar_parts, parse_crime_time, is_arrest
from beatwatch.operators.frames import get_latest_per_key, union_by_name, split_by_time
from beatwatch.operators.joins import join_lookup
from beatwatch.schemas import CRIME_TRENDS, Table
from beatwatch.sources import files
from beatwatch.sources.stores import FolderStore, Target, open_folder
from beatwatch.sources.tables import Source, read_table
from beatwatch.workspace import checkpoint_with_metric

_TEXT_COLUMNS = (
    "case_number",
    "date_text",
    "block",
    "primary_type",
    "description",
    "location_description",
    "arrest",
    "domestic",
    "district",
    "latitude",
    "longitude",
)
CURRENT_INCIDENTS = Table(
    "current_incidents",
    dict(
        incident_id="bigint",
        **dict.fromkeys(_TEXT_COLUMNS, "string"),
        exported_at="timestamp",
        first_exported_at="timestamp",
    ),
    key=("incident_id",),
)
CURRENT_TRENDS = Table(
    "current_crime_trends", dict(CRIME_TRENDS.columns, arrest_count="bigint")
)
APPLIED_EXPORTS = Table(
    "applied_exports", dict(exported_at="timestamp", records="bigint")
)
MERGED_EXPORTS = replace(APPLIED_EXPORTS, name="merged_exports")

_TREND_GROUP_COLUMNS = dict(year="int", month="int", day_of_week="string")
_COUNTED_INCIDENTS = Table(
    "counted_incidents",
    dict(
        incident_id="bigint",
        exported_at="timestamp",
        filed_at="timestamp",
        arrested="boolean",
        **_TREND_GROUP_COLUMNS,
    ),
    key=("incident_id",),
)


def upsert_current_incidents(
    spark: SparkSession, source: Source, target: Target = None, *, loads: int = 3
) -> DataFrame:
    """Upsert exports into `current_incidents`, keeping only the latest version of each incident.

    Exports not yet recorded in `merged_exports` are processed in `loads` batches. The merge is
    idempotent and independent of batch order. The table is partitioned by the month in which an
    incident was first exported, and each batch reads and rewrites only the affected partitions.
    """
    store = open_folder(spark, target)
    current_table = store.merged(CURRENT_INCIDENTS, "first_exported_at")
    for load in _iter_pending_loads(
        read_table(spark, source, "incidents"), store, MERGED_EXPORTS, loads
    ):
        versions = load.withColumn("first_exported_at", F.col("exported_at"))
        current_table.merge(CURRENT_INCIDENTS.conform(versions), _merge_latest_versions)
    return current_table.read().drop("period")


def incremental_trends_merge(
    spark: SparkSession, source: Source, target: Target = None, *, loads: int = 3
) -> DataFrame:
    """Update `current_crime_trends` with exports not yet recorded in `applied_exports`.

    Each incident is counted once, so a revision removes it from its previous group. An incident
    stays in the month partition of the export it was first loaded from. Each batch recomputes only
    the affected partitions, so an interrupted batch can safely be rerun.
    """
    store = open_folder(spark, target)
    state_store = FolderStore(spark, store.path(f"_state/{CURRENT_TRENDS.name}"))
    state_table = state_store.merged(_COUNTED_INCIDENTS, "filed_at")
    subtotals_path = state_store.path("subtotals")
    sum_exprs = [F.sum(name).alias(name) for name in ("crime_count", "arrest_count")]

    for load in _iter_pending_loads(
        read_table(spark, source, "incidents"), store, APPLIED_EXPORTS, loads
    ):
        records = load.withColumns(
            dict(
                occurred_at=parse_crime_time(),
                arrested=is_arrest(),
                filed_at=F.col("exported_at"),
            )
        )
        records = _COUNTED_INCIDENTS.conform(
            records.withColumns(calendar_parts("occurred_at"))
        )
        affected_months = state_table.merge(records, _merge_latest_keeping_partition)
        affected_incidents = state_table.read().filter(
            F.col("period").isin(affected_months)
        )
        incident_counts = affected_incidents.selectExpr(
            "*", "1 AS crime_count", "int(arrested) AS arrest_count"
        )
        writer = (
            incident_counts.groupBy("period", *_TREND_GROUP_COLUMNS)
            .agg(*sum_exprs)
            .write.partitionBy("period")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            subtotals_path, "overwrite"
        )
        trends = (
            state_store.read_folder(CURRENT_TRENDS, subtotals_path)
            .groupBy(*_TREND_GROUP_COLUMNS)
            .agg(*sum_exprs)
        )
        store.replace(CURRENT_TRENDS, trends)
    return store.read(CURRENT_TRENDS)


def _iter_pending_loads(
    incidents: DataFrame, store: FolderStore, control_table: Table, loads: int
) -> Iterator[DataFrame]:
    """Yield batches of exports that are missing from `control_table` or whose row count changed.

    A batch is recorded in the control table only after the caller processes it and requests the
    next one.
    """

    def count_by_export(df: DataFrame) -> DataFrame:
        return df.groupBy("exported_at").agg(F.count("*").alias("records"))

    completed_paths = files.list_complete_subfolders(
        store.spark, store.path(control_table.name)
    )
    if completed_paths:
        applied = store.spark.read.schema(control_table.ddl).parquet(*completed_paths)
        pending = (
            count_by_export(incidents)
            .join(applied, applied.columns, "left_anti")
            .drop("records")
        )
        pending, min_export_micros = checkpoint_with_metric(
            pending, F.min(F.unix_micros("exported_at"))
        )
        if min_export_micros is None:
            return
        recent_incidents = incidents.filter(
            f"exported_at >= timestamp_micros({min_export_micros}L)"
        )
        incidents = join_lookup(recent_incidents, pending, ["exported_at"], "left_semi")
    for load_id, load in enumerate(
        split_by_time(incidents, "exported_at", loads), start=len(completed_paths)
    ):
        yield load
        store.append(control_table, count_by_export(load), f"{load_id:06d}")


def _merge_latest_versions(stored: DataFrame, load: DataFrame) -> DataFrame:
    versions = stored.unionByName(load)
    latest = get_latest_per_key(
        versions, ["incident_id"], ["exported_at"], earliest=F.min("first_exported_at")
    )
    return latest.withColumn("first_exported_at", F.col("earliest"))


def _merge_latest_keeping_partition(stored: DataFrame, load: DataFrame) -> DataFrame:
    versions = union_by_name([stored.withColumn("stored_at", F.col("filed_at")), load])
    partition_timestamp = F.coalesce(F.min("stored_at"), F.min("filed_at"))
    latest = get_latest_per_key(
        versions, ["incident_id"], ["exported_at"], place=partition_timestamp
    )
    return latest.withColumn("filed_at", F.col("place"))

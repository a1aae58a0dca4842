"""Cases and updates in the event topic that are not yet in the batch exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.functions.fields import is_arrest, null_if_empty
from beatwatch.functions.measures import arrest_rate
from beatwatch.operators.events import ARRIVAL_ORDER, get_valid_events
from beatwatch.operators.frames import get_latest_per_key, union_with_label
from beatwatch.schemas import EVENT_FIELDS
from beatwatch.sources.tables import Source, read_table


def batch_and_live_view(spark: SparkSession, source: Source) -> DataFrame:
    """Compute counts and arrest rates across batch incidents and live cases not yet exported.

    Live cases are deduplicated by case number, keeping the latest valid message.
    """
    incidents = read_table(spark, source, "incidents")
    events = get_valid_events(
        read_table(spark, source, "crime_events"), "primary_type", "arrest"
    )
    exported = incidents.select("case_number").distinct()
    live = get_latest_per_key(events, ["case_number"], ARRIVAL_ORDER).join(
        exported, "case_number", "left_anti"
    )
    group_cols = [
        null_if_empty(name).alias(name) for name in ("district", "primary_type")
    ]
    totals = (
        union_with_label("layer", dict(batch=incidents, live=live))
        .groupBy(*group_cols)
        .agg(
            F.expr("count_if(layer = 'batch') AS batch_count"),
            F.expr("count_if(layer = 'live') AS live_count"),
            F.count("*").alias("total_crimes"),
            F.count_if(is_arrest()).alias("total_arrests"),
        )
    )
    return totals.withColumn("arrest_rate", arrest_rate())


def event_incident_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each case in the event topic as `new`, `same` or `changed` against the incidents.

    The case's latest valid message is compared with its most recently exported record. Missing,
    null and empty values are treated as equal.
    """
    field_mapping = {
        name: column for name, column in EVENT_FIELDS.items() if name != "case_number"
    }
    events = get_valid_events(read_table(spark, source, "crime_events"), *field_mapping)
    latest_events = get_latest_per_key(
        events, ["case_number"], ARRIVAL_ORDER, message_count=F.count("*")
    )
    versions = read_table(spark, source, "incidents").selectExpr(
        "case_number",
        "exported_at",
        "incident_id",
        *(f"{column} AS exported_{name}" for name, column in field_mapping.items()),
    )
    latest_incidents = get_latest_per_key(
        versions, ["case_number"], ["exported_at", "incident_id"]
    )
    diff_sql = ", ".join(
        f"if(coalesce({name}, '') <> coalesce(exported_{name}, ''), '{name}', NULL)"
        for name in field_mapping
    )
    changed_fields = F.expr(
        f"if(incident_id IS NULL, array(), array_compact(array({diff_sql})))"
    )
    joined = latest_events.join(latest_incidents, "case_number", "left").withColumn(
        "changed_fields", changed_fields
    )
    return joined.selectExpr(
        "case_number",
        "message_count",
        "incident_id",
        """CASE WHEN incident_id IS NULL THEN 'new'
                WHEN size(changed_fields) > 0 THEN 'changed'
                ELSE 'same' END AS status""",
        "changed_fields",
    )

"""Reconcile the alerts table with the alert log. They are written separately and can diverge.

Alerts are matched on district and timestamp, at microsecond precision.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.operators.alerts import from_log_entries, stable_id
from beatwatch.operators.comparisons import compare_counts
from beatwatch.schemas import ALERTS, Table
from beatwatch.sources.stores import Target, open_store
from beatwatch.sources.tables import Source, read_table
from beatwatch.workspace import checkpoint

UNUSABLE_LOGS = Table("unusable_alert_logs", dict(log_id="string", doc="string"))

_ALERT_KEY = ["district", "raised_at"]
_ALERT_KEY_NOT_NULL = "district IS NOT NULL AND raised_at IS NOT NULL"


def alert_store_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count matched and unmatched alerts in the alerts table and the log, by day and district.

    Duplicates match one-to-one: two stored rows and one logged row give one match and one
    `only_stored`.
    """
    key_counts = compare_counts(
        _ALERT_KEY,
        stored=read_table(spark, source, "stored_alerts"),
        logged=from_log_entries(read_table(spark, source, "alert_logs")),
    )
    daily_counts = key_counts.groupBy(
        F.to_date("raised_at").alias("alert_day"), "district"
    ).agg(
        F.sum("stored").alias("stored_count"),
        F.sum("logged").alias("logged_count"),
        F.expr(f"sum(if({_ALERT_KEY_NOT_NULL}, least(stored, logged), 0)) AS matched"),
    )
    return daily_counts.selectExpr(
        "*",
        "stored_count - matched AS only_stored",
        "logged_count - matched AS only_logged",
    )


def restore_alerts_from_log(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Insert logged alerts that are missing from the alerts table and return them.

    All stored alerts are copied unchanged to the target's `alerts` table, and restored alerts are
    assigned unused IDs. The target may be the store being repaired. Log documents with no district
    or timestamp are quarantined in `unusable_alert_logs`.
    """
    store = open_store(spark, target)
    store.insert_missing(ALERTS, read_table(spark, source, "stored_alerts"))
    alerts = store.read(ALERTS)
    logged = from_log_entries(read_table(spark, source, "alert_logs"))
    store.replace(UNUSABLE_LOGS, logged.filter(f"NOT ({_ALERT_KEY_NOT_NULL})"))

    first_entry = F.expr(
        "min_by((event_count, threshold, severity, log_id), log_id) AS entry"
    )
    deduplicated = (
        logged.filter(_ALERT_KEY_NOT_NULL).groupBy(*_ALERT_KEY).agg(first_entry)
    )
    stored_keys = alerts.select(*_ALERT_KEY).distinct()
    restored = checkpoint(
        deduplicated.join(stored_keys, _ALERT_KEY, "left_anti").select(
            *_ALERT_KEY, "entry.*"
        )
    )
    store.insert_missing(ALERTS, _assign_unique_ids(restored, alerts))
    return restored


def _assign_unique_ids(restored: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign hash IDs that avoid future serial IDs, retrying with a new salt on collision."""
    for attempt in count():
        with_ids = restored.withColumn("alert_id", stable_id(f"restored {attempt}"))
        id_counts = compare_counts(["alert_id"], old=existing, new=with_ids)
        if id_counts.filter("new > 0 AND old + new > 1").isEmpty():
            return with_ids

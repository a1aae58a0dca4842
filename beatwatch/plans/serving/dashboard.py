"""Metrics for the operations dashboard."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.operators.frames import union_with_label, get_top_n
from beatwatch.operators.incidents import arrest_rates_by_type
from beatwatch.schemas import ARREST_RATES, Table
from beatwatch.session import use_utc
from beatwatch.sources.alert_stores import newest_alerts, newest_in_database
from beatwatch.sources.stores import Target, open_store
from beatwatch.sources.tables import Source, count_rows, read_table, resolve_jdbc_table
from beatwatch.workspace import checkpoint

log = logging.getLogger(__name__)

CHARTED_ALERTS = 100
LISTED_ALERTS = 10
LISTED_RATES = 15

_PANEL = Table(
    "panel",
    dict(position="int", label="string", amount="double", raised_at="timestamp"),
    optional=("label", "amount", "raised_at"),
)


def latest_alerts(
    spark: SparkSession, source: Source, *, limit: int = 100
) -> DataFrame:
    """Return the latest stored alerts with all their columns."""
    use_utc(spark)
    database, table = resolve_jdbc_table(spark, source, "stored_alerts")
    if database:
        return newest_in_database(database, table, limit)
    return newest_alerts(read_table(spark, source, "stored_alerts"), limit)


def dashboard_refresh(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Compute all dashboard panels from the alert stores and the stored arrest rates.

    Panels are recomputed on every refresh. Rates come from the target's `arrest_rates` table,
    which is built from the incidents if `populate_serving_tables` has not populated it yet. The
    refresh fails if that table exists with the finer-grained, by-race schema.
    """
    alerts_df = checkpoint(latest_alerts(spark, source, limit=CHARTED_ALERTS))
    total_alerts = count_rows(spark, source, "stored_alerts")
    store = open_store(spark, target)
    rates_df = store.read(ARREST_RATES)
    if rates_df.isEmpty():
        rates_df = store.replace(
            ARREST_RATES, arrest_rates_by_type(read_table(spark, source, "incidents"))
        )
    rates_df = rates_df.selectExpr("crime_type AS label", "arrest_rate AS amount")
    recent_df = alerts_df.filter(F.col("position") <= LISTED_ALERTS)

    panels = dict(
        total_alerts=spark.sql(f"SELECT 1 AS position, {total_alerts} AS amount"),
        logged_alerts=spark.sql(
            f"SELECT 1 AS position, {_count_logged_alerts(spark, source)} AS amount"
        ),
        latest_district=alerts_df.selectExpr(
            "1 AS position", "min_by(district, position) AS label"
        ),
        by_hour=_build_histogram(alerts_df, F.hour("raised_at")),
        by_district=_build_histogram(alerts_df, F.col("district")),
        recent=recent_df.withColumnsRenamed(
            dict(district="label", event_count="amount")
        ),
        top_rates=get_top_n(rates_df, LISTED_RATES, F.desc("amount"), "label"),
    )
    return union_with_label(
        "panel", {name: _PANEL.conform(df) for name, df in panels.items()}
    )


def _build_histogram(alerts_df: DataFrame, group_key: Column) -> DataFrame:
    counts_df = alerts_df.groupBy(group_key.alias("label")).agg(
        F.count("*").alias("amount")
    )
    return get_top_n(counts_df, CHARTED_ALERTS, "label")


def _count_logged_alerts(spark: SparkSession, source: Source) -> int:
    """Count alert log rows, returning 0 on a read failure so the dashboard stays available."""
    try:
        return count_rows(spark, source, "alert_logs")
    except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
        log.warning("The alert log cannot be read and counts as empty: %s", error)
        return 0

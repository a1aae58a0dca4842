"""Migration from a legacy detector, reusing its existing alerts table and document log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.operators.alerts import as_alerts, from_log_entries, with_timestamp_text
from beatwatch.operators.bursts import BurstRule
from beatwatch.operators.running import with_row_number
from beatwatch.schemas import ALERT_LOGS, SERIAL_ALERTS
from beatwatch.sources import files
from beatwatch.sources.alert_stores import (
    append_to_log,
    newest_alerts,
    newest_in_database,
)
from beatwatch.sources.console import preview, print_alerts
from beatwatch.sources.stores import JdbcStore, Store, Target, open_store
from beatwatch.sources.tables import Source, normalize_input, read_table
from beatwatch.streaming.burst_finder import BurstFinder
from beatwatch.streaming.detectors import district_events, try_to_log
from beatwatch.streaming.runner import Batch, StreamJob, StreamOptions

REPORTED_ALERTS = 100


def detector_takeover_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    rule: BurstRule = BurstRule(),
    log_target: Target = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append detected alerts to an existing alerts table and document log, and print each one.

    The target's `alerts` table keeps its six-column schema, including `id` and `timestamp`. New IDs
    continue from its maximum ID, so this job must be the only writer. The log is `alert_logs` in
    `log_target`, or in the target by default. Empty stores are first backfilled from the source's
    `stored_alerts` or `alert_logs`. Prints the total count and the latest alerts, and returns the
    table with the log's row count in a `logged_alerts` column.
    """
    job = StreamJob(spark, "takeover", source, target, options)
    log_store = job.store if log_target is None else open_store(spark, log_target)
    _backfill_history(job, source, log_store)
    events = job.in_order(district_events)
    burst_finder = BurstFinder(job, events, rule)

    def process_batch(batch: Batch) -> None:
        alerts = as_alerts(
            burst_finder.new_alerts(batch), "burst", rule.threshold, ["message_id"]
        )
        numbered_df = with_row_number(
            alerts, [], ["raised_at", "message_id"], "number"
        ).selectExpr(
            "*",
            f"{_get_max_id_before_batch(job, batch)}L + number AS id",
            "raised_at AS timestamp",
        )
        job.store.append(SERIAL_ALERTS, numbered_df, batch.name)
        try_to_log(alerts, batch.name, log_store)
        print_alerts(alerts)

    job.run(events, process_batch)
    alert_count, _ = job.store.summary(SERIAL_ALERTS, "id")
    preview(
        f"The newest of {alert_count} alerts",
        _read_latest_alerts(job.store),
        REPORTED_ALERTS,
    )
    log_count, _ = log_store.summary(ALERT_LOGS, "log_id")
    return job.store.read(SERIAL_ALERTS).withColumn(
        "logged_alerts", F.lit(log_count).cast("bigint")
    )


def _backfill_history(job: StreamJob, source: Source, log_store: Store) -> None:
    """Backfill stores that were empty on the first run, retrying any interrupted backfill."""
    spark = job.spark
    marker_path = f"{job.folder}/history"
    if not files.read_marker(spark, marker_path):
        store_dfs = dict(
            table=job.store.read(SERIAL_ALERTS), log=log_store.read(ALERT_LOGS)
        )
        empty_stores = [name for name, df in store_dfs.items() if df.isEmpty()]
        files.write_marker(spark, marker_path, " ".join(["lacking:", *empty_stores]))
    pending_stores = files.read_marker(spark, marker_path).split()
    if "table" in pending_stores:
        history_df = read_table(spark, source, "stored_alerts")
        renamed_df = history_df.withColumnsRenamed(
            dict(alert_id="id", raised_at="timestamp")
        )
        job.store.append(SERIAL_ALERTS, renamed_df, "history")
    if "log" in pending_stores:
        history_df = from_log_entries(read_table(spark, source, "alert_logs"))
        append_to_log(log_store, with_timestamp_text(history_df), "history")
    files.write_marker(spark, marker_path, "lacking:")


def _get_max_id_before_batch(job: StreamJob, batch: Batch) -> int:
    """Return the maximum ID as of the batch's first attempt, so replays assign the same IDs."""
    marker_path = f"{job.folder}/last_id"
    recorded_batch, _, max_id = files.read_marker(job.spark, marker_path).partition(" ")
    if recorded_batch != batch.name:
        max_id = job.store.summary(SERIAL_ALERTS, "id")[1] or 0
        files.write_marker(job.spark, marker_path, f"{batch.name} {max_id}")
    return int(max_id)


def _read_latest_alerts(store: Store) -> DataFrame:
    if isinstance(store, JdbcStore):
        return newest_in_database(store, SERIAL_ALERTS.name, REPORTED_ALERTS)
    return newest_alerts(
        normalize_input(store.read(SERIAL_ALERTS), "stored_alerts"), REPORTED_ALERTS
    )

"""Tests for backfilling, summarising and repairing the alert stores."""

from beatwatch.plans.alerts.backfills import burst_alert_backfill
from beatwatch.plans.alerts.history import alert_episodes
from beatwatch.plans.alerts.repair import (
    alert_store_reconciliation,
    restore_alerts_from_log,
)
from tests.builders import timestamp_at, incident, log_entry, stored_alert, write_tables
from tests.checking import assert_rows


def test_backfill_rerun_stores_only_new_alerts(spark, source_of, target):
    source = source_of(incidents=[incident(second, second) for second in range(5)])
    burst_alert_backfill(spark, source, target)
    write_tables(source, incidents=[incident(14, 14)])
    assert burst_alert_backfill(spark, source, target).count() == 2
    stored = spark.read.parquet(f"{target}/alerts").select(
        "district", "raised_at", "event_count"
    )
    assert_rows(stored, [(7, timestamp_at(4), 5), (7, timestamp_at(14), 6)])


def test_gap_of_exactly_one_minute_continues_episode(spark, source_of):
    alerts = [
        stored_alert(9, -30, event_count=8),
        stored_alert(4, -30),
        stored_alert(1, 30),
        stored_alert(2, 90.000001, event_count=None),
        stored_alert(3, None),
        stored_alert(5, 0, district=None),
    ]
    expected = [
        (7, timestamp_at(-30), timestamp_at(30), 4, 3, 8),
        (7, timestamp_at(90.000001), timestamp_at(90.000001), 2, 1, None),
    ]
    assert_rows(alert_episodes(spark, source_of(stored_alerts=alerts)), expected)


def test_reconciliation_matches_duplicates_one_to_one_and_never_matches_null_keys(
    spark, source_of
):
    source = source_of(
        stored_alerts=[
            stored_alert(1, 0),
            stored_alert(2, 0),
            stored_alert(3, 0, district=None),
        ],
        alert_logs=[
            log_entry("a", 0, district="007"),
            log_entry("b", 0, district="N/A"),
        ],
    )
    day = timestamp_at(0).date()
    expected = [(day, 7, 2, 1, 1, 1, 0), (day, None, 1, 1, 0, 1, 1)]
    assert_rows(alert_store_reconciliation(spark, source), expected)


def test_restore_inserts_each_missing_alert_once_with_new_id(spark, source_of, target):
    source = source_of(
        stored_alerts=[stored_alert(10, 0), stored_alert(40, None)],
        alert_logs=[
            log_entry("a", 0),
            log_entry("c", 5.5, event_count=9),
            log_entry("b", 5.5, event_count=" 6 "),
            log_entry("d", 7, timestamp="pending"),
        ],
    )
    assert_rows(
        restore_alerts_from_log(spark, source, target),
        [(7, timestamp_at(5.5), 6, 5, "HIGH", "b")],
    )
    assert_rows(
        spark.read.parquet(f"{target}/unusable_alert_logs").select("log_id"), [("d",)]
    )

    in_place_source = {"stored_alerts": target / "alerts", "*": source}
    assert restore_alerts_from_log(spark, in_place_source, target).isEmpty()
    repaired = spark.read.parquet(f"{target}/alerts").selectExpr(
        "least(alert_id, 41)", "raised_at"
    )
    assert_rows(repaired, [(10, timestamp_at(0)), (40, None), (41, timestamp_at(5.5))])


def test_restored_alert_id_does_not_collide_with_existing_ids(
    spark, source_of, tmp_path
):
    def restore_and_get_ids(stored, target):
        source = source_of(stored_alerts=stored, alert_logs=[log_entry("a", 5)])
        restore_alerts_from_log(spark, source, target)
        return {
            row.alert_id for row in spark.read.parquet(f"{target}/alerts").collect()
        }

    [default_id] = restore_and_get_ids([], tmp_path / "first")
    existing_alerts = [stored_alert(default_id, 0), stored_alert(2**63 - 1, 1)]
    assert len(restore_and_get_ids(existing_alerts, tmp_path / "second")) == 3

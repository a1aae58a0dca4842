"""Streaming tests for batch boundaries, restarts and failures. Malformed messages are synthetic."""

import json
import random
import time
import uuid

import pytest
from beatwatch.plans.alerts.repair import alert_store_reconciliation
from beatwatch.streaming.intake import event_digest_stream, validate_event_stream
from beatwatch.streaming.runner import StreamJob, StreamOptions
from beatwatch.streaming.totals import (
    event_time_counts_stream,
    live_arrest_rates_stream,
)
from beatwatch.streaming.windows import (
    district_activity_sessions_stream,
    sliding_window_alert_stream,
)
from tests.builders import (
    timestamp_at,
    date_text,
    message,
    messages_at,
    raw_message,
    write_tables,
)
from tests.checking import assert_rows, executed_plans

BURST = [0, 1, 2, 3, 4, 9, 13, 14, 20, 24]


def test_archive_is_scanned_once_and_streamed_in_bounded_batches(
    spark, source_of, target
):
    source = source_of(crime_events=messages_at([n * 7 % 40 // 2 for n in range(40)]))
    job = StreamJob(spark, "probe", source, target, StreamOptions(batch_messages=6))
    batches = []
    with executed_plans(spark) as metrics:
        stream = job.in_order(lambda df: df.select("arrived_at", "message_id"))
        job.run(stream, lambda batch: batches.append(sorted(batch.rows.collect())))
    streamed_rows = [row for batch in batches for row in batch]
    assert len(streamed_rows) == metrics.rows_read(
        "crime_events"
    ) == 40 and streamed_rows == sorted(streamed_rows)
    assert max(map(len, batches)) == 6


def test_sliding_window_updates_existing_row_as_count_grows(spark, source_of, target):
    def run_stream():
        settings = dict(length_seconds=120, threshold=2)
        return sliding_window_alert_stream(spark, source, target, **settings).drop(
            "district"
        )

    source = source_of(crime_events=messages_at([0, 60, 61]))
    assert_rows(run_stream(), [(timestamp_at(0), timestamp_at(120), 3)])
    write_tables(source, crime_events=messages_at([119.999, 120, 5000], first_id=3))
    assert_rows(
        run_stream(),
        [
            (timestamp_at(0), timestamp_at(120), 4),
            (timestamp_at(60), timestamp_at(180), 4),
        ],
    )
    assert spark.read.parquet(f"{target}/sliding_alerts").count() == 2


def test_open_session_continues_after_restart(spark, source_of, target):
    def run_stream():
        return district_activity_sessions_stream(spark, source, target, min_events=2)

    source = source_of(crime_events=messages_at([0, 60]))
    assert_rows(run_stream(), [("007", timestamp_at(0), timestamp_at(60), 2)])
    write_tables(
        source, crime_events=messages_at([120, 180.001, 5000, 5001], first_id=2)
    )
    assert_rows(
        run_stream(),
        [
            ("007", timestamp_at(0), timestamp_at(120), 3),
            ("007", timestamp_at(5000), timestamp_at(5001), 2),
        ],
    )


def test_follow_up_reclassifies_case_and_stale_message_is_ignored(
    spark, source_of, target
):
    source = source_of(crime_events=[message(1, 10, primary_type="THEFT")])
    follow_up = message(2, 20, case_number="C1", primary_type="", arrest="true")
    for next_message in (
        follow_up,
        message(3, 15, case_number="C1", primary_type="FRAUD"),
    ):
        live_arrest_rates_stream(spark, source, target)
        write_tables(source, crime_events=[next_message])
    assert_rows(live_arrest_rates_stream(spark, source, target), [(None, 1, 1, 100)])


def test_reports_are_shuffled_as_one_row_per_case_bucket(spark, source_of):
    cases = [
        message(n, n, case_number=f"JA{n:06d}", primary_type="THEFT")
        for n in range(1000)
    ]
    with executed_plans(spark) as metrics:
        rates_df = live_arrest_rates_stream(spark, source_of(crime_events=cases))
    assert_rows(rates_df, [("THEFT", 1000, 0, 0)])
    assert metrics.most_rows_shuffled == 10


def test_new_case_rewrites_only_rate_file_for_its_crime_type(spark, source_of, target):
    cases = [message(n, n, primary_type=f"TYPE {n % 20}") for n in range(200)]
    source = source_of(crime_events=cases)
    live_arrest_rates_stream(spark, source, target)
    original_files = set((target / "live_arrest_rates").rglob("*.parquet"))
    write_tables(
        source, crime_events=[message(200, 200, primary_type="TYPE 3", arrest="true")]
    )
    rates_df = live_arrest_rates_stream(spark, source, target).filter(
        "total_crimes > 10"
    )
    assert_rows(rates_df.drop("arrest_rate"), [("TYPE 3", 11, 1)])
    assert (
        len(original_files) > 8
        and sum(not path.exists() for path in original_files) == 1
    )


def test_late_events_are_counted_separately_and_undated_events_quarantined(
    spark, source_of, target
):
    events = messages_at([-5, 7199.999, 7200], date=date_text(1800))
    source = source_of(crime_events=[*events, message(9, 0, date="UNKNOWN")])
    assert_rows(
        event_time_counts_stream(spark, source, target),
        [("007", timestamp_at(0), 2, 1)],
    )
    assert_rows(
        spark.read.parquet(f"{target}/undated_events").select("message_id"), [(9,)]
    )


def test_quarantine_preserves_raw_payload(spark, source_of, target):
    # The second message simulates a truncated JSON payload.
    source = source_of(
        crime_events=[message(1, 0, block="ELM"), raw_message(2, 0, '{"case')]
    )
    validate_event_stream(spark, source, target)
    assert_rows(
        spark.read.parquet(f"{target}/valid_events").select("block"), [("ELM",)]
    )
    quarantined_df = spark.read.parquet(f"{target}/quarantined_events").select(
        "payload", "status"
    )
    assert_rows(quarantined_df, [('{"case', "parse_error")])


def test_digest_with_start_at_latest_skips_existing_messages(spark, source_of, target):
    source = source_of(crime_events=messages_at([0, 1]))
    options = StreamOptions(start_at_latest=True)
    assert event_digest_stream(spark, source, target, options=options).isEmpty()
    write_tables(source, crime_events=[raw_message(2, 1, "{}")])
    expected_line = "[unknown] unknown - None"
    assert_rows(
        event_digest_stream(spark, source, target, options=options),
        [(2, expected_line)],
    )
    assert_rows(
        spark.read.text(f"{target}/event_digest_text").select("value"),
        [(expected_line,)],
    )

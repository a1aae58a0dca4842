"""Tests for the command-line interface."""

import pytest

from beatwatch.catalog import JOBS
from beatwatch.cli import build_parser, run
from tests.builders import messages_at
from tests.checking import assert_rows


def run_cli(spark, command):
    return run(spark, build_parser().parse_args(command.split()))


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_prints_or_saves_result(spark, town, target, capsys):
    run_cli(spark, f"latest_alerts --source {town} --limit 3")
    assert capsys.readouterr().out.count("HIGH") == 3
    run_cli(
        spark,
        f"side_table_comparison --source {town} --side-tables arrests --save {target}",
    )
    assert_rows(
        spark.read.parquet(str(target)).groupBy("side_table").count(), [("arrests", 15)]
    )


def test_accepts_rule_and_stream_options_as_individual_flags(spark, source_of, target):
    topic = f"{source_of(crime_events=messages_at([0, 1, 5, 6]))}/crime_events.parquet"
    flags = (
        "--window-seconds 2 --threshold 2 --cooldown-seconds 0.5 --batch-messages 100"
    )
    run_cli(
        spark,
        f"burst_alert_stream --table crime_events={topic} --target {target} {flags}",
    )
    alerts = spark.read.parquet(f"{target}/alerts")
    assert_rows(alerts.select("message_id", "threshold"), [(1, 2), (3, 2)])


def test_table_option_requires_location(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["latest_alerts", "--table", "stored_alerts"])
    assert "NAME=LOCATION" in capsys.readouterr().err

"""Tests for taking over a legacy alerts table and log, using Derby embedded in the test JVM."""

import uuid

import pytest

from beatwatch.plans.serving.dashboard import dashboard_refresh
from beatwatch.sources.stores import JdbcStore
from beatwatch.streaming.runner import StreamOptions
from beatwatch.streaming.takeover import detector_takeover_stream
from tests.builders import timestamp_at, incident, messages_at
from tests.checking import assert_rows, stopped_at

EXPECTED_ALERT_COLUMNS = [
    "id",
    "district",
    "timestamp",
    "event_count",
    "threshold",
    "severity",
]


@pytest.fixture
def database(spark):
    """Create and seed an alerts table with the legacy detector's schema; return the JDBC URL."""
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    JdbcStore(spark, jdbc_url).execute(
        """CREATE TABLE alerts (
               id INT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, district INT,
               "TIMESTAMP" TIMESTAMP, event_count INT, threshold INT, severity VARCHAR(20))""",
        """INSERT INTO alerts (district, "TIMESTAMP")
           VALUES (1, '2024-12-31 00:00:00'), (2, NULL), (3, '2024-12-31 23:59:59')""",
    )
    return jdbc_url


def test_alerts_are_appended_exactly_once_to_legacy_table(
    spark, source_of, tmp_path, database
):
    source = source_of(crime_events=messages_at([0, 1, 2, 3, 4, 14]), alert_logs=[])
    options = StreamOptions(checkpoint=str(tmp_path / "checkpoint"))
    settings = dict(log_target=tmp_path / "log", options=options)
    with stopped_at(JdbcStore, "append", call=1, after=True):
        detector_takeover_stream(spark, source, database, **settings)
    alerts_df = detector_takeover_stream(spark, source, database, **settings)
    latest_alerts_df = alerts_df.filter("id > 2").select("id", "timestamp")
    assert_rows(
        latest_alerts_df,
        [(3, timestamp_at(-1)), (4, timestamp_at(4)), (5, timestamp_at(14))],
    )
    assert [
        name.lower() for name in spark.read.jdbc(database, "alerts").columns
    ] == EXPECTED_ALERT_COLUMNS


def test_dashboard_pushes_count_and_sort_down_to_database(
    spark, source_of, database, monkeypatch
):
    monkeypatch.delattr(JdbcStore, "load")
    source = {"stored_alerts": database, "*": source_of(incidents=[incident(1)])}
    panels_df = dashboard_refresh(spark, source)
    assert_rows(panels_df.filter("panel = 'total_alerts'").select("amount"), [(3.0,)])
    recent_alerts_df = panels_df.filter("panel = 'recent'").select("position", "label")
    assert_rows(recent_alerts_df, [(1, "3"), (2, "1"), (3, "2")])

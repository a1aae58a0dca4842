"""Test helpers for comparing results, capturing execution metrics and injecting failures."""

import json
import re
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import duckdb
import pytest

from beatwatch.definitions import load_sql_definitions, prepend_views
from beatwatch.session import session_settings

SQL_DEFINITIONS = load_sql_definitions()
UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|BatchEvalPython"


def _sort_key(row):
    return [
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    ]


def assert_rows(df, expected):
    """Assert that a DataFrame has exactly these rows, ignoring order and float rounding errors."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    approx_expected = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-7) if isinstance(v, float) else v
            for v in row
        )
        for row in sorted(expected, key=_sort_key)
    ]
    assert actual == approx_expected


def query(source, statement):
    """Run DuckDB SQL against a source directory, with the shared views available."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection.execute(prepend_views(statement))


def assert_matches_sql_definition(result_df, name, source):
    """Assert that a job's result matches the output of its SQL definition on the same source."""
    cursor = query(source, SQL_DEFINITIONS[name])
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_rows(result_df, cursor.fetchall())


@dataclass
class ExecutionMetrics:
    """Operator names for each executed Spark plan, plus scan and shuffle row counts."""

    plans: list = field(default_factory=list)
    rows_by_scan: dict = field(default_factory=dict)
    most_rows_shuffled: int = 0

    def rows_read(self, table):
        return sum(
            count
            for (_, path), count in self.rows_by_scan.items()
            if f"/{table}" in path
        )


def _walk_plan(plan):
    yield plan
    for child in plan["children"]:
        yield from _walk_plan(child)


@contextmanager
def executed_plans(spark, forbidden=UNSCALABLE_OPERATORS):
    """Capture all plans executed in the block and assert that no operator matches `forbidden`.

    Writes and checkpoints are included.
    """
    sc = spark._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
                yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = list(
            map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        )

    scan_locations = {}
    for event in events:
        if "sparkPlanInfo" in event:
            nodes = list(_walk_plan(event["sparkPlanInfo"]))
            metrics.plans.append([node["nodeName"] for node in nodes])
            for node in nodes:
                row_metrics = [
                    m for m in node["metrics"] if m["name"] == "number of output rows"
                ]
                scan_locations |= {
                    m["accumulatorId"]: node["metadata"].get("Location")
                    for m in row_metrics
                }
        for accumulator in event.get("Stage Info", {}).get("Accumulables", []):
            if location := scan_locations.get(accumulator["ID"]):
                metrics.rows_by_scan[accumulator["ID"], location] = int(
                    accumulator["Value"]
                )
            if (
                accumulator.get("Name")
                == "internal.metrics.shuffle.write.recordsWritten"
            ):
                metrics.most_rows_shuffled = max(
                    metrics.most_rows_shuffled, int(accumulator["Value"])
                )
    assert metrics.plans and not [
        op for plan in metrics.plans for op in plan if re.search(forbidden, op)
    ]


@contextmanager
def stopped_at(owner, method, call, *, after=False):
    """Inject a failure on the `call`-th invocation of a method and assert that the block raises it.

    The error is raised before the method runs, or after it returns if `after` is true.
    """
    original, calls = getattr(owner, method), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(method)
        result = original(*args, **kwargs) if after or len(calls) != call else None
        if len(calls) == call:
            raise OSError("simulated stop")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield

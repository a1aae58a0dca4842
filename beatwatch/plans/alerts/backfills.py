"""Batch jobs that apply the detector rules to stored data, reusing the streaming operators."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.functions.fields import to_microseconds, null_if_empty
from beatwatch.operators.alerts import as_alerts
from beatwatch.operators.bursts import BurstRule, burst_alerts, trailing_counts
from beatwatch.operators.cooldown import BREACHED, RULE, apply_cooldown
from beatwatch.operators.events import ARRIVAL_ORDER, get_valid_events
from beatwatch.operators.incidents import parse_occurred_at
from beatwatch.operators.joins import broadcast_if_small, join_lookup
from beatwatch.operators.running import SEQUENCE, SLICE_COLUMNS, with_row_number
from beatwatch.schemas import ALERTS
from beatwatch.sources.stores import Target, open_store
from beatwatch.sources.tables import Source, read_table
from beatwatch.workspace import checkpoint

# Longer periods duplicate fewer events across boundaries, but join each event to more alerts.
WINDOWS_PER_PERIOD = 8
MAX_UNSPLIT_EVENTS = 20_000

_ARRIVAL_COLUMNS = ("message_id", "district", "arrived_at")
_RULE_DISTRICT_KEY = (RULE, "district")
_PERIOD_KEY = ["district", "period"]


def running_district_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each valid stored event with the cumulative event count for its district."""
    events = _materialize_valid_events(spark, source)
    return with_row_number(events, ["district"], ARRIVAL_ORDER, "event_count")


def trailing_district_counts(
    spark: SparkSession, source: Source, *, window_seconds: float = 60
) -> DataFrame:
    """Return each valid stored event with the detector's trailing-window count at arrival."""
    events = _materialize_valid_events(spark, source)
    counts = trailing_counts(
        events, "arrived_at", ["message_id"], event_count=window_seconds
    )
    return counts.select(*_ARRIVAL_COLUMNS, "event_count")


def burst_alert_backfill(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    rule: BurstRule = BurstRule(),
) -> DataFrame:
    """Backfill burst alerts over the full incident history, using occurrence time as event time.

    Alerts are inserted into the `alerts` table, skipping any already stored by a previous run.
    """
    tiebreakers = ("incident_id", "exported_at")
    incidents = read_table(spark, source, "incidents").filter(
        "case_number <> '' AND district <> ''"
    )
    crimes = parse_occurred_at(incidents).selectExpr(
        "district", "occurred_at AS raised_at", *tiebreakers
    )
    triggers = burst_alerts(crimes, "raised_at", tiebreakers, rule)
    alerts = checkpoint(
        as_alerts(triggers, "incident burst", rule.threshold, tiebreakers)
    )
    open_store(spark, target).insert_missing(ALERTS, alerts)
    return alerts.selectExpr(
        "district_text AS district",
        "raised_at",
        "incident_id",
        "int(event_count) AS event_count",
        "threshold",
        "severity",
    )


def alert_threshold_backtest(
    spark: SparkSession,
    source: Source,
    *,
    windows: Sequence[int] = (60, 300),
    thresholds: Sequence[int] = (5, 20, 100),
    cooldowns: Sequence[int] = (10, 60),
) -> DataFrame:
    """Count breaches and alerts for each combination of window, threshold and cooldown.

    Windows and cooldowns are in seconds. Events are sorted once for all combinations, and each
    event remains a single row with one breach flag per combination.
    """
    if min(*windows, *cooldowns) <= 0:
        raise ValueError("Windows and cooldowns must be positive")
    events = _materialize_valid_events(spark, source)
    window_sizes = {f"count_{seconds}": seconds for seconds in windows}
    param_grid = sorted(set(product(windows, thresholds, cooldowns)))
    flags_sql = ", ".join(
        f"count_{window} >= {threshold}" for window, threshold, _ in param_grid
    )
    flagged = trailing_counts(
        events, "arrived_at", ["message_id"], **window_sizes
    ).selectExpr(
        "district",
        "micros",
        SEQUENCE,
        *SLICE_COLUMNS,
        f"array({flags_sql}) AS {BREACHED}",
    )
    outcomes = flagged.selectExpr(
        "district", f"posexplode({BREACHED}) AS ({RULE}, is_breach)"
    )
    breach_counts = outcomes.groupBy(*_RULE_DISTRICT_KEY).agg(
        F.count_if("is_breach").alias("breach_count")
    )
    cooldowns_us = [to_microseconds(cooldown) for *_, cooldown in param_grid]
    alerts = apply_cooldown(
        flagged.filter(F.array_contains(BREACHED, True)), ["district"], cooldowns_us
    )
    alert_counts = alerts.groupBy(*_RULE_DISTRICT_KEY).agg(
        F.count("*").alias("alert_count")
    )
    grid_sql = ", ".join(
        f"({window}, {threshold}, {cooldown})"
        for window, threshold, cooldown in param_grid
    )
    return breach_counts.join(
        alert_counts, list(_RULE_DISTRICT_KEY), "left"
    ).selectExpr(
        f"inline(array(array({grid_sql})[{RULE}])) AS (window_seconds, threshold, cooldown_seconds)",
        "district",
        "breach_count",
        "coalesce(alert_count, 0) AS alert_count",
    )


def alert_evidence(
    spark: SparkSession, source: Source, *, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Enrich each burst alert with its window's cases, their most frequent type and the station.

    The cooldown limits how many alerts can share an event, so the cost is proportional to the
    output size. Each alert's full window is available under one (district, period) join key, so
    the join and aggregation run in the same task. Only skewed periods are spread across tasks.
    """
    events = _materialize_valid_events(spark, source, "case_number", "primary_type")
    triggers = burst_alerts(
        events.select(*_ARRIVAL_COLUMNS), "arrived_at", ["message_id"], rule
    )
    window_us = to_microseconds(rule.window_seconds)
    # Assign each event to its own period, and to the next if a window ending there can include it.
    period_sql, last_period_sql = (
        f"(unix_micros(arrived_at) + {offset_us}L) div {WINDOWS_PER_PERIOD * window_us}L"
        for offset_us in (0, window_us - 1)
    )
    binned_events = events.selectExpr(
        "*", f"explode(sequence({period_sql}, {last_period_sql})) AS period"
    )
    stations = read_table(spark, source, "stations").select("district", "station_name")
    alerts = join_lookup(
        checkpoint(triggers), stations, ["district"], "left"
    ).selectExpr(
        "district",
        "station_name",
        "message_id AS trigger_id",
        "arrived_at AS raised_at",
        f"{period_sql} AS period",
    )
    alerts = checkpoint(alerts)
    period_counts = binned_events.groupBy(*_PERIOD_KEY).count()
    skewed_keys = checkpoint(
        period_counts.filter(f"count > {MAX_UNSPLIT_EVENTS}").drop("count")
    )
    non_skewed_events = join_lookup(
        binned_events, skewed_keys, _PERIOD_KEY, "left_anti"
    )
    evidence = _aggregate_alert_windows(
        non_skewed_events.join(broadcast_if_small(alerts), _PERIOD_KEY), window_us
    )
    if skewed_keys.isEmpty():
        return evidence
    skewed_alerts = join_lookup(alerts, skewed_keys, _PERIOD_KEY, "left_semi")
    return evidence.unionByName(
        _aggregate_alert_windows(
            join_lookup(binned_events, skewed_alerts, _PERIOD_KEY), window_us
        )
    )


def _aggregate_alert_windows(alert_events: DataFrame, window_us: int) -> DataFrame:
    """Aggregate the events in each alert's window, given alerts joined to events by period."""
    age_sql = "unix_micros(raised_at) - unix_micros(arrived_at)"
    evidence = (
        alert_events.filter(f"{age_sql} BETWEEN 0 AND {window_us - 1}")
        .filter("arrived_at < raised_at OR message_id <= trigger_id")
        .groupBy("trigger_id", *_PERIOD_KEY, "raised_at", "station_name")
        .agg(
            F.expr("int(count(*)) AS event_count"),
            F.sort_array(F.collect_set("case_number")).alias("case_numbers"),
            F.mode(null_if_empty("primary_type"), deterministic=True).alias("top_type"),
        )
    )
    return evidence.selectExpr(
        "trigger_id AS message_id",
        "* EXCEPT (trigger_id, period, station_name)",
        "station_name",
    )


def _materialize_valid_events(
    spark: SparkSession, source: Source, *fields: str
) -> DataFrame:
    """Checkpoint valid events to avoid reparsing, as range partitioning takes multiple passes."""
    events = get_valid_events(read_table(spark, source, "crime_events"), *fields)
    return checkpoint(events.select(*_ARRIVAL_COLUMNS, *fields))

"""A forward as-of join that handles keys that are skewed on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwatch.operators.frames import union_by_name
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.running import with_running_aggregates
from beatwatch.workspace import checkpoint

MAX_LISTED_TIMES = 64


def with_next_time(
    df: DataFrame, events: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add `next_time`: the earliest event time for the row's key at or after the row's own time.

    Nearly all keys have few events, whose times are joined to each row as an array. For hot keys,
    rows and events are unioned into one timeline and a running minimum is taken in descending time
    order, which avoids a many-to-many join.
    """
    df = checkpoint(df)
    event_times = checkpoint(events.select(key, time_col).dropna().distinct())
    hot_keys = checkpoint(
        event_times.groupBy(key)
        .count()
        .filter(f"count > {MAX_LISTED_TIMES}")
        .select(key)
    )
    if hot_keys.isEmpty():
        return _next_time_from_arrays(df, event_times, key, time_col)
    regular_dfs, hot_dfs = (
        [join_lookup(side, hot_keys, [key], how) for side in (df, event_times)]
        for how in ("left_anti", "left_semi")
    )
    return _next_time_from_arrays(*regular_dfs, key, time_col).unionByName(
        _next_time_from_timeline(*hot_dfs, key, time_col)
    )


def _next_time_from_arrays(
    df: DataFrame, event_times: DataFrame, key: str, time_col: str
) -> DataFrame:
    times_by_key = event_times.groupBy(key).agg(F.collect_list(time_col).alias("times"))
    next_time = f"array_min(filter(times, other -> other >= {time_col})) AS next_time"
    return join_lookup(df, times_by_key, [key], "left").selectExpr(
        *df.columns, next_time
    )


def _next_time_from_timeline(
    df: DataFrame, event_times: DataFrame, key: str, time_col: str
) -> DataFrame:
    probes = df.withColumn("is_row", F.lit(True))
    timeline = union_by_name(
        [probes, event_times.withColumn("next_time", F.col(time_col))]
    )
    descending_order = [F.desc(time_col), F.asc_nulls_first("is_row")]
    filled = with_running_aggregates(timeline, [key], descending_order, next_time=F.min)
    return filled.filter("is_row").select(*df.columns, "next_time")

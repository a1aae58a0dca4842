"""Gap-based sessionization of timestamped rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwatch.functions.fields import to_microseconds

GAPS_PER_BLOCK = 10_000

Measures = Mapping[str, Callable[[str], Column]]


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: float,
    **measures: Callable[[str], Column],
) -> DataFrame:
    """Group each key's rows into sessions whose consecutive rows are at most `gap_seconds` apart.

    Returns one row per session with `started_at`, `ended_at` and the aggregate of each named
    column, which must be `F.sum`, `F.min` or `F.max`. No task processes a key's full history: rows
    are pre-aggregated into buckets one gap wide, buckets are merged within time blocks, and only
    sessions near a block boundary (at most two per block) are compared across blocks.
    """
    gap = to_microseconds(gap_seconds)
    if gap <= 0:
        raise ValueError("The gap must be positive")
    block_size = gap * GAPS_PER_BLOCK
    measures = dict(first_micros=F.min, last_micros=F.max, **measures)

    spans = df.withColumns(
        dict.fromkeys(("first_micros", "last_micros"), F.unix_micros(time_col))
    )
    bucket_start = F.expr(f"first_micros - pmod(first_micros, {gap}L)")
    buckets = _aggregate_measures(
        spans.withColumn("tick", bucket_start), [*keys, "tick"], measures
    )
    with_blocks = buckets.withColumn(
        "block_start", F.expr(f"tick - pmod(tick, {block_size}L)")
    )
    block_sessions = _merge_spans(with_blocks, [*keys, "block_start"], gap, measures)

    is_interior = f"first_micros - block_start >= {gap} AND last_micros - block_start < {block_size - gap}"
    rekeyed = block_sessions.withColumn(
        "block_start", F.expr(f"if({is_interior}, block_start, NULL)")
    )
    return _merge_spans(rekeyed, [*keys, "block_start"], gap, measures).selectExpr(
        *keys,
        "timestamp_micros(first_micros) AS started_at",
        "timestamp_micros(last_micros) AS ended_at",
        f"* EXCEPT ({', '.join(keys)}, block_start, first_micros, last_micros)",
    )


def _merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int, measures: Measures
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_micros")
    is_session_start = F.col("first_micros") - F.lag("last_micros").over(window) > gap
    flagged = spans.withColumn("starts_run", is_session_start)
    with_session_ids = flagged.withColumn("run", F.count_if("starts_run").over(window))
    return _aggregate_measures(with_session_ids, [*keys, "run"], measures).drop("run")


def _aggregate_measures(
    df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
    )

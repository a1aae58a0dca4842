"""Exact percentiles per key, without collecting a key's values into a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwatch.operators.joins import join_lookup
from beatwatch.operators.running import with_running_aggregates
from beatwatch.workspace import checkpoint


def exact_percentiles(
    df: DataFrame, key: str, value: str, **percentiles: int
) -> DataFrame:
    """Compute `row_count`, the non-null `value_count` and each named percentile per key.

    Null keys are included. Uses the nearest-rank method: for n values in ascending order,
    percentile p is the value at position ceil(n * p / 100).
    """
    # Wrap the key in a struct to make the join null-safe.
    histogram = checkpoint(df.groupBy(F.struct(key).alias("wrapped"), value).count())
    group_counts = histogram.groupBy("wrapped").agg(
        F.expr("sum(count) AS row_count"),
        F.expr(f"sum(if({value} IS NULL, 0, count)) AS value_count"),
    )
    cumulative = with_running_aggregates(
        histogram, ["wrapped"], [F.asc_nulls_last(value)], count=F.sum
    )
    percentile_exprs = (
        F.expr(
            f"min({value}) FILTER (WHERE count * 100 >= value_count * {percentile}) AS {name}"
        )
        for name, percentile in percentiles.items()
    )
    with_counts = join_lookup(cumulative, group_counts, ["wrapped"])
    return with_counts.groupBy(f"wrapped.{key}", "row_count", "value_count").agg(
        *percentile_exprs
    )

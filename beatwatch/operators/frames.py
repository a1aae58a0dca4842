"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from beatwatch.session import shuffle_partitions


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_by_name`, with each DataFrame's name in a leading `label_col` column."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but blocks predicate pushdown for expensive expressions.

    Spark pushes a filter below a projection by inlining the expression, which would parse the same
    text once per reference. It cannot push a filter on generated columns below the generator.
    """
    computed = F.struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(computed)))


def get_top_n(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the first `limit` rows by `order_by`, with a leading 1-based `position` column.

    Each task keeps only its local top rows, and row numbers are assigned after the limit.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order_by`, plus any aggregates over all the key's rows.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    grouped = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("last_row"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    return grouped.select(*keys, "last_row.*", *aggregates)


def repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Like `groupBy`, but stops Spark from coalescing small, expensive groups into few tasks."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def split_by_time(df: DataFrame, time_col: str, num_splits: int) -> list[DataFrame]:
    """Split `df` into at most `num_splits` consecutive time ranges with similar row counts.

    Rows with the same timestamp always stay together.
    """
    if num_splits < 1:
        raise ValueError("There must be at least one part")
    probabilities = [i / num_splits for i in range(1, num_splits)]
    timestamps = df.select(F.unix_micros(time_col).alias("micros"))
    quantiles = (
        timestamps.approxQuantile("micros", probabilities, 0.1 / num_splits)
        if probabilities
        else []
    )
    bounds = [
        f"timestamp_micros({micros}L)" for micros in sorted(set(map(int, quantiles)))
    ]
    if not bounds:
        return [df]
    inner_predicates = [
        f"{time_col} > {start} AND {time_col} <= {end}"
        for start, end in pairwise(bounds)
    ]
    return [
        df.filter(predicate)
        for predicate in (
            f"{time_col} <= {bounds[0]}",
            *inner_predicates,
            f"{time_col} > {bounds[-1]}",
        )
    ]

"""Equi-joins that handle key skew on the left side.

Both joins require the right side to have only a few rows per key, and `how` to be one of `inner`,
`left`, `left_semi` or `left_anti`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwatch.session import broadcast_threshold, shuffle_partitions
from beatwatch.workspace import checkpoint

MAX_SALTS = 1000
ROW_OVERHEAD_BYTES = 32


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join `lookup` if it fits the session's broadcast threshold; otherwise salt it."""
    lookup = checkpoint(lookup)
    if _estimate_size_bytes(lookup) <= broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of `df` to spread them across tasks.

    One pass over the join keys detects those that could overload a task. Their rows are salted by
    source partition ID, and only the matching rows in `other` are replicated for every salt.
    """
    n_salts = min(shuffle_partitions(df.sparkSession), MAX_SALTS)
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_hashes = (
        df.selectExpr(f"{key_hash} AS key").freqItems(["key"], 0.5 / n_salts).first()[0]
    )
    is_hot = (
        f"{key_hash} IN ({', '.join(map(str, hot_hashes))})" if hot_hashes else "false"
    )
    left = df.withColumn(
        "salt", F.expr(f"if({is_hot}, spark_partition_id() % {n_salts}, 0)")
    )
    right = other.withColumn(
        "salt", F.expr(f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0)))")
    )
    return left.join(right, [*keys, "salt"], how).drop("salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to an already checkpointed `df` if it fits the broadcast threshold."""
    is_small = _estimate_size_bytes(df) <= broadcast_threshold(df.sparkSession)
    return F.broadcast(df) if is_small else df


def _estimate_size_bytes(df: DataFrame) -> int:
    fixed_size = ROW_OVERHEAD_BYTES + 8 * len(df.columns)
    variable_sizes = [
        f"coalesce(octet_length(CAST({name} AS string)), 0L)"
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    return (
        df.selectExpr(f"sum({' + '.join([str(fixed_size), *variable_sizes])})").first()[
            0
        ]
        or 0
    )

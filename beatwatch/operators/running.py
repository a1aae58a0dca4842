"""Running aggregates that do not require all of a key's rows to be in one task.

A window partitioned by district limits parallelism to the number of districts and is bottlenecked
by the largest. Instead, rows are range-partitioned, sorted and split into slices of bounded size.
Each slice of a key starts from one carry-forward row that aggregates the key's earlier slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from beatwatch.session import session_settings
from beatwatch.workspace import checkpoint_with_metric

SLICE_ROWS = 500_000

# Columns added by `with_running_aggregates`, all monotonic in row order: the row's sequence
# number, its range partition, and its slice within that partition.
SEQUENCE = "sequence_no"
RANGE = "range_no"
SLICE = "slice_no"
SLICE_COLUMNS = (RANGE, SLICE)

# AQE coalesces partitions by compressed size, and duplicate rows compress to almost nothing.
_RANGE_COALESCE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
}


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Callable[[str], Column],
) -> DataFrame:
    """Replace each named column with its running aggregate per key, including the current row.

    Each aggregate must be able to merge its own partial results: `F.sum`, `F.min` or `F.max`.
    Null keys form their own group. Rows that tie in `order_by` are accumulated one at a time.
    """
    sorted_df, n_partitions = assign_sequence_numbers(df, [*keys, *order_by])
    # monotonically_increasing_id() stores the partition ID above its lowest 33 bits.
    sliced = sorted_df.selectExpr(
        "*",
        f"int({SEQUENCE} >> 33) AS {RANGE}",
        f"{SEQUENCE} div {SLICE_ROWS} AS {SLICE}",
    )
    aggregates = {name: agg_fn(name) for name, agg_fn in measures.items()}

    def aggregate_over(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: aggregate.over(frame) for name, aggregate in aggregates.items()}

    totals = sliced.groupBy(*SLICE_COLUMNS, *keys).agg(
        *(a.alias(name) for name, a in aggregates.items())
    )
    carry_forward = totals.withColumns(
        aggregate_over(Window.partitionBy(*keys).orderBy(SLICE), -1)
    )
    return (
        sliced.unionByName(carry_forward, allowMissingColumns=True)
        .repartitionById(n_partitions, RANGE)
        .withColumns(aggregate_over(slice_window(keys), Window.currentRow))
        .filter(f"{SEQUENCE} IS NOT NULL")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add the 1-based row number within each key as the bigint column `name`."""
    numbered = with_running_aggregates(
        df.withColumn(name, F.lit(1)), keys, order_by, **{name: F.sum}
    )
    return numbered.drop(SEQUENCE, *SLICE_COLUMNS)


def slice_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over a key's rows within one slice.

    It requires no shuffle when applied to the output of `with_running_aggregates`.
    """
    return Window.partitionBy(*SLICE_COLUMNS, *keys).orderBy(SEQUENCE)


def assign_sequence_numbers(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Sort rows into balanced range partitions and add an increasing `sequence_no`.

    The sequence has gaps between partitions. Range boundaries are sampled, so the result is
    checkpointed to keep them stable. Returns the DataFrame and its number of range partitions.
    """
    # Use the source partition as the last range key so heavily duplicated rows stay distributed.
    sorted_df = (
        df.selectExpr("*", "spark_partition_id() AS origin")
        .repartitionByRange(*order_by, "origin")
        .sortWithinPartitions(*order_by)
        .selectExpr("* EXCEPT (origin)", f"monotonically_increasing_id() AS {SEQUENCE}")
    )
    with session_settings(df.sparkSession, _RANGE_COALESCE_SETTINGS):
        sorted_df, max_sequence = checkpoint_with_metric(sorted_df, F.max(SEQUENCE))
    return sorted_df, ((max_sequence or 0) >> 33) + 1

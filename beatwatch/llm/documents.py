"""Shared Spark helpers for the corpus operators: document keys, folds and sampling.

A document is a row with an integer `doc_id` and a `text`; either may be null. Rows that match on
both are duplicates of one document; rows that share only the id are different documents.
Operators pack the other columns into a struct to avoid name collisions with their own columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwatch.workspace import new_temp_path

# A word is a run of characters other than ASCII whitespace (space, and tab to carriage return).
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def doc_key() -> Column:
    """Build the document key column `doc`. It is never null and sorts by id, null ids last."""
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    # Match the type read back from Parquet, so joins need no cast and no extra shuffle.
    return key.cast(
        "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
    ).alias("doc")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into its document key `doc` and a struct `row` of all its columns."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def pack_unique_rows(docs: DataFrame) -> DataFrame:
    """Like `pack_rows`, but keep only each document's first row, ordered by its other columns."""
    dedup_window = Window.partitionBy("doc").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    ranked = pack_rows(docs).withColumn("copy_no", F.row_number().over(dedup_window))
    return ranked.filter("copy_no = 1").drop("copy_no")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the id string's CRC-32 modulo `num_folds` is `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled ids and return their `doc_id`, `text` and `label` rows.

    `labels` has a `doc_id` and a `label`. Labels other than 0 and 1 are ignored, and an id that has
    both counts as 1. Ids are sampled by hash, so the result is deterministic. No text is shuffled.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def limit_text_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets it.

    Spark defaults to 64 MB, and each task holds several copies of a batch. The setting is not
    restored, because results are evaluated lazily after the operator returns.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8MB")


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet to the shared directory and read it back to truncate its lineage."""
    path = new_temp_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]

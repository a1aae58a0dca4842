"""Approximate nearest neighbour search using multi-index hashing of learned binary codes.

Vectors are encoded and hash-partitioned into shards of bounded size. Queries are replicated to
every shard in bounded blocks. Within a shard, the multi-index retrieves all codes within a Hamming
radius and the candidates are re-ranked by exact distance. Each shard emits only its top k per
query, and the result is independent of the sharding.

Vectors are dropped if they are null or all zero, contain a null or non-finite component, have a
null `vec_id`, or do not have the most common dimension. Duplicate ids keep their smallest vector.
Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwatch.llm.documents import checkpoint_to_parquet
from beatwatch.llm.multi_index import (
    BinaryEncoder,
    MultiIndex,
    hamming_distances,
    find_k_nearest,
)
from beatwatch.operators.frames import repartition_and_group
from beatwatch.session import shuffle_partitions
from beatwatch.workspace import checkpoint

# Maximum vector components per shard or query block, and minimum rows to justify a separate task.
MAX_TASK_COMPONENTS = 2**22
MIN_SHARD_ROWS = 500
CALIBRATION_QUERIES = 300

_GROUP_KEYS = ["shard", "block"]


@dataclass(frozen=True)
class VectorIndex:
    """Indexed `rows` (`vec_id`, `embedding`, `code`) with their count, encoder and search radius."""

    rows: DataFrame
    size: int
    coder: BinaryEncoder
    radius: int


def build_index(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.98,
    bits: int = 128,
    max_sample: int = 8000,
    seed: int = 0,
) -> VectorIndex:
    """Build an index that encodes each `embedding` in `bits` bits, a multiple of 64.

    The rotation is fitted on at most `max_sample` vectors. The search radius is calibrated to reach
    `target_recall` for the `k` true neighbours within the sample. This is conservative, since
    neighbours are closer in the full dataset.
    """
    if bits < 64 or bits % 64:
        raise ValueError("The number of bits must be a multiple of 64")
    dim_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = dim_counts.orderBy(F.desc("count"), "length").first()
    dim = most_common.length if most_common else 1
    valid_df = _prepare_vectors(vectors, dim)

    sample_table = (
        valid_df.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id")
        .limit(max_sample)
        .toArrow()
    )
    sample = (
        _to_matrix(sample_table["embedding"]).astype(float)
        if sample_table.num_rows
        else np.zeros((1, dim))
    )
    encoder = BinaryEncoder.learn(sample, bits, seed)

    def encode(embeddings: pa.Array) -> pa.Array:
        codes = encoder.encode(_to_matrix(embeddings)).view(np.int64)
        code_lists = pa.FixedSizeListArray.from_arrays(codes.ravel(), bits // 64)
        return code_lists.cast(pa.list_(pa.int64()))

    code = F.arrow_udf(encode, "array<bigint>")("embedding")
    encoded_df = checkpoint_to_parquet(
        valid_df.withColumn("code", code), "vector-index"
    )
    return VectorIndex(
        encoded_df,
        encoded_df.count(),
        encoder,
        _estimate_radius(sample, encoder, k, target_recall),
    )


def search(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours, excluding the query itself.

    The output columns are `query_id`, `rank`, `vec_id` and Euclidean `distance`. Ties are broken by
    the smaller id. A query with fewer than `k` matches within the radius falls back to exact
    search, so it returns fewer than `k` rows only if the index is too small.
    """
    queries = checkpoint(_prepare_vectors(queries, len(index.coder.centre)))
    matches = checkpoint(_search_within(index, queries, k, index.radius))
    complete_ids = matches.filter(F.col("rank") == k).select("query_id")
    fallback_queries = checkpoint(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if fallback_queries.isEmpty():
        return matches
    return matches.join(complete_ids, "query_id", "left_semi").union(
        exact_search(index, fallback_queries, k)
    )


def exact_search(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the exact `k` nearest neighbours, like `search` with a radius covering every row."""
    queries = _prepare_vectors(queries, len(index.coder.centre))
    return _search_within(index, queries, k, index.coder.projection.shape[1])


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the recall@k of `search` against exact search, or 1 if there are no neighbours."""
    ground_truth = exact_search(index, queries, k).select("query_id", "vec_id")
    joined_df = ground_truth.join(
        search(index, queries, k), ["query_id", "vec_id"], "left"
    )
    num_found, num_expected = joined_df.agg(F.count("rank"), F.count("*")).first()
    return num_found / num_expected if num_expected else 1.0


def _search_within(
    index: VectorIndex, queries: DataFrame, k: int, radius: int
) -> DataFrame:
    encoder = index.coder
    rows_per_task = max(MAX_TASK_COMPONENTS // len(encoder.centre), 1)
    parallelism = min(
        shuffle_partitions(queries.sparkSession), index.size // MIN_SHARD_ROWS
    )
    num_shards = max(math.ceil(index.size / rows_per_task), parallelism, 1)
    num_blocks = max(math.ceil(queries.count() / rows_per_task), 1)
    index_df = index.rows.withColumns(
        {
            "shard": _hash_partition_id(num_shards),
            "block": _explode_partition_ids(num_blocks),
        }
    )
    query_df = queries.withColumns(
        {
            "shard": _explode_partition_ids(num_shards),
            "block": _hash_partition_id(num_blocks),
        }
    )

    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard.sort_by("vec_id"), block, encoder, k, radius)

    cogrouped = repartition_and_group(index_df, _GROUP_KEYS).cogroup(
        repartition_and_group(query_df, _GROUP_KEYS)
    )
    shard_top_k = cogrouped.applyInArrow(
        search_group, "query_id bigint, vec_id bigint, distance double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return shard_top_k.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(f"rank <= {k}")


def _search_shard(
    shard: pa.Table, block: pa.Table, encoder: BinaryEncoder, k: int, radius: int
) -> pa.Table:
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if shard.num_rows and block.num_rows:
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["embedding"])
        multi_index = MultiIndex(_to_matrix(shard["code"]).view(np.uint64), radius)
        query_ids = block["vec_id"].to_numpy()
        queries = _to_matrix(block["embedding"])
        for query_id, query, code in zip(
            query_ids, queries, encoder.encode(queries), strict=True
        ):
            candidates = multi_index.within_radius(code)
            candidates = candidates[ids[candidates] != query_id]
            top_k, distances = find_k_nearest(vectors[candidates], query, k)
            matches.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], distances)
            )
    columns = [np.concatenate(column) for column in zip(*matches, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "distance"])


def _estimate_radius(
    sample: np.ndarray, encoder: BinaryEncoder, k: int, target_recall: float
) -> int:
    codes = encoder.encode(sample)
    distances = []
    for row, query in enumerate(sample[:CALIBRATION_QUERIES]):
        neighbours, _ = find_k_nearest(sample, query, k + 1)
        distances.extend(
            hamming_distances(codes[neighbours[neighbours != row]], codes[row])
        )
    return (
        int(np.quantile(distances, target_recall, method="higher")) if distances else 0
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_df.select(F.col("vec_id").cast("bigint"), "embedding")


def _prepare_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors).filter(F.size("embedding") == dim)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)

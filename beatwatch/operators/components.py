"""Connected components by iterative contraction, for graphs of any size and diameter.

Each task contracts its partition of the graph, one bounded chunk of edges at a time. A node assigned
to several roots links those roots in the next, smaller graph. Roots are chosen at random, so each
level is expected to eliminate a constant fraction of the nodes. When neighbours have similar ids, as
grid cells or time-ordered incidents do, nearly all nodes are eliminated in one level.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwatch.workspace import checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 1_000_000
NODES_PER_BATCH = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every `node` of the undirected bigint edges (`source`, `target`) to a `component`.

    The component id is the id of an arbitrary node in that component.
    """
    edges = checkpoint(edges.select("source", "target"))
    levels = []
    while not levels or not edges.isEmpty():
        roots = checkpoint(_contract_edges(edges, seed=len(levels)))
        levels.append(roots.selectExpr("node", "roots[0] AS component"))
        root_edges = roots.filter("size(roots) > 1").selectExpr(
            "roots[0] source", "explode(roots) target"
        )
        edges = root_edges.filter("source <> target").distinct()

    labels = levels.pop()
    for level in reversed(levels):
        merged = level.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = merged.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return the distinct `roots` assigned to each `node`, one per chunk that contains it."""
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    # Range partitioning co-locates a node's edges but still splits a node too large for one task.
    partitioned = symmetric_edges.repartitionByRange(
        "source", "target"
    ).sortWithinPartitions("source")
    contract = partial(_contract_chunks, seed=seed, chunk_size=EDGES_PER_CHUNK)
    contracted = partitioned.mapInArrow(contract, "node bigint, root bigint")
    return contracted.groupBy("node").agg(
        F.sort_array(F.collect_set("root")).alias("roots")
    )


def _contract_chunks(
    batches: Iterable[pa.RecordBatch], seed: int, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    chunk, size = [], 0
    for batch in batches:
        chunk.append(np.stack([batch["source"].to_numpy(), batch["target"].to_numpy()]))
        size += batch.num_rows
        if size >= chunk_size:
            yield from _contract_chunk(chunk, seed)
            chunk, size = [], 0
    if size:
        yield from _contract_chunk(chunk, seed)


def _contract_chunk(chunk: list[np.ndarray], seed: int) -> Iterator[pa.RecordBatch]:
    """Map each node in a chunk to the node with the lowest priority value in its component.

    The chunk is consumed in place, one batch at a time, because full working copies would multiply
    its memory footprint.
    """
    nodes = _distinct_nodes(chunk)
    for index, edges in enumerate(chunk):
        batch_nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
        chunk[index] = np.searchsorted(nodes, batch_nodes).astype(np.int32)[
            endpoints.reshape(2, -1)
        ]
    labels = _find_component_roots(chunk, len(nodes))

    batch_slices = [
        slice(start, start + NODES_PER_BATCH)
        for start in range(0, len(nodes), NODES_PER_BATCH)
    ]
    roots = np.arange(len(nodes), dtype=np.int32)
    for batch_slice in batch_slices:
        batch_labels, label_indices = np.unique(
            labels[batch_slice], return_inverse=True
        )
        priorities = _node_priorities(nodes[batch_slice], seed)
        min_priorities = _node_priorities(nodes[roots[batch_labels]], seed)
        np.minimum.at(min_priorities, label_indices, priorities)
        new_roots = batch_slice.start + np.flatnonzero(
            priorities == min_priorities[label_indices]
        )
        roots[labels[new_roots]] = new_roots
    for batch_slice in batch_slices:
        # A view would keep the whole node array in memory while the next chunk is buffered.
        yield pa.record_batch(
            {
                "node": nodes[batch_slice].copy(),
                "root": nodes[roots[labels[batch_slice]]],
            }
        )


def _distinct_nodes(chunk: list[np.ndarray]) -> np.ndarray:
    nodes = np.empty(sum(edges.size for edges in chunk), dtype=np.int64)
    size = 0
    for edges in chunk:
        batch_nodes = _unique_in_place(edges.flatten())
        nodes[size : size + len(batch_nodes)] = batch_nodes
        size += len(batch_nodes)
    return _unique_in_place(nodes[:size])


def _unique_in_place(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, but sorts `values` in place to avoid a copy."""
    values.sort()
    is_first = np.ones(len(values), dtype=bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _find_component_roots(chunk: list[np.ndarray], size: int) -> np.ndarray:
    """Map each of `size` node indices to the lowest index in its component within the chunk."""
    parents = np.arange(size, dtype=np.int32)
    while any(edges.size for edges in chunk):
        for edges in chunk:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        for index, edges in enumerate(chunk):
            edges = parents[edges]
            chunk[index] = edges[:, edges[0] != edges[1]]
    return parents


def _node_priorities(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node ids to unique pseudorandom priorities that are consistent across tasks."""
    priorities = nodes.view(np.uint64)
    for factor in np.random.default_rng(seed).integers(2**64, size=2, dtype=np.uint64):
        priorities = priorities * (factor | np.uint64(1))
        priorities ^= priorities >> np.uint64(32)
    return priorities

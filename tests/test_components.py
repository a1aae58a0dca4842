"""Tests for the correctness and memory usage of the per-task connected-components step."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from beatwatch.operators import components
from tests import brute_force

BYTES_PER_EDGE = 16


def run_collapse_chunks(source, target, batch_rows, seed=0):
    batches = pa.table(dict(source=source, target=target)).to_batches(batch_rows)
    return components._contract_chunks(batches, seed, components.EDGES_PER_CHUNK)


@pytest.mark.parametrize("chunks", [1, 3])
def test_peak_task_memory_is_bounded_by_chunk_size(chunks):
    source = np.arange(chunks * components.EDGES_PER_CHUNK)
    batches = run_collapse_chunks(source, source + 1, batch_rows=10_000)
    tracemalloc.start()
    try:
        node_count = sum(batch.num_rows for batch in batches)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert node_count == len(source) + chunks
    assert peak < 3 * BYTES_PER_EDGE * components.EDGES_PER_CHUNK


@pytest.mark.parametrize("seed", range(4))
def test_root_is_min_priority_node_across_batches(monkeypatch, seed):
    monkeypatch.setattr(components, "NODES_PER_BATCH", 7)
    source, target = (
        np.random.default_rng(seed).integers(-300, 300, (2, 150 * (seed + 1))) * 2**54
    )
    expected = []
    for component in brute_force.components(zip(source, target)):
        nodes = np.array(list(component))
        root = nodes[components._node_priorities(nodes, seed).argmin()]
        expected += [(node, root) for node in nodes]
    actual = pa.Table.from_batches(
        run_collapse_chunks(source, target, batch_rows=11, seed=seed)
    )
    assert sorted(zip(*actual.to_pydict().values())) == sorted(expected)

"""Tests for the block-pair search against an all-pairs comparison."""

import math
from collections import defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from beatwatch.operators.block_search import search_blocks

# Small integers produce many ties and many pairs exactly at the distance or time threshold.
coordinates = st.integers(0, 8).map(float)
crimes = st.tuples(st.integers(0, 6), st.tuples(coordinates, coordinates, coordinates))


@settings(deadline=None, database=None, derandomize=True, max_examples=40)
@given(
    st.integers(1, 150).flatmap(
        lambda size: st.lists(crimes, min_size=size, max_size=size)
    )
)
def test_counts_and_latest_predecessors_match_brute_force(samples):
    incidents = sorted(
        (second, incident_id, point)
        for incident_id, (second, point) in enumerate(samples)
    )
    rows = [
        dict(
            zip("xyz", point),
            second=second,
            incident_id=incident_id,
            primary_type="THEFT",
            **role
        )
        for second, incident_id, point in reversed(incidents)
        for role in (
            dict(is_probe=False, patch=incident_id % 2),
            dict(is_probe=True, patch=None),
        )
    ]
    expected = defaultdict(list)
    for index, (second, incident_id, point) in enumerate(incidents):
        for prev_second, prev_id, prev_point in incidents[:index]:
            if second - prev_second <= 2 and math.dist(point, prev_point) <= 5:
                expected[incident_id, prev_id % 2].append(prev_id)

    actual = search_blocks(pa.Table.from_pylist(rows), chord=5, seconds=2).to_pylist()
    assert {
        (row["incident_id"], row["patch"]): (row["predecessors"], row["latest_id"])
        for row in actual
    } == {
        key: (len(predecessors), predecessors[-1])
        for key, predecessors in expected.items()
    }

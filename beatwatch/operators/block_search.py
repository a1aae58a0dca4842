"""Executor-side near-repeat search: match a block of probes against a block of candidates."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from beatwatch.functions.sphere import AXES

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_SCHEMA = (
    "incident_id bigint, primary_type string, patch bigint, predecessors bigint, "
    "latest_second bigint, latest_id bigint"
)
LEAF_SIZE = 32


def search_blocks(rows: pa.Table, chord: float, seconds: int) -> pa.Table:
    """Return the predecessor count and latest predecessor for each probe and candidate patch."""
    # Sort each probe before its own candidate row so its predecessors fall within one index range.
    sort_keys = [
        ("second", "ascending"),
        ("incident_id", "ascending"),
        ("is_probe", "descending"),
    ]
    rows = rows.sort_by(sort_keys)
    times = rows["second"].to_numpy()
    ids = rows["incident_id"].to_numpy()
    window_starts = np.searchsorted(times, times - seconds)
    coords = np.stack([rows[axis].to_numpy() for axis in AXES])
    is_probe = rows["is_probe"].to_numpy()
    patches = rows["patch"].drop_null().to_numpy()
    probes = np.flatnonzero(is_probe)
    candidates = np.flatnonzero(~is_probe)

    results = []
    for patch in np.unique(patches):
        counts, latest = _search_predecessors(
            coords, window_starts, probes, candidates[patches == patch], chord
        )
        hits = np.flatnonzero(counts)
        results.append(
            np.stack([hits, np.full(len(hits), patch), counts[hits], latest[hits]])
        )
    hits, patch, counts, latest = np.hstack(results)
    probe_cols = {
        name: rows[name].take(hits) for name in ("incident_id", "primary_type")
    }
    patch_cols = dict(patch=patch, predecessors=counts)
    return pa.table(
        probe_cols
        | patch_cols
        | dict(latest_second=times[latest], latest_id=ids[latest])
    )


def _search_predecessors(
    coords: np.ndarray,
    window_starts: np.ndarray,
    probes: np.ndarray,
    candidates: np.ndarray,
    chord: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and latest index of each probe's predecessors within `chord`, by row index.

    As in a k-d tree, candidates are split only for probes whose search radius partially overlaps
    their bounding box. Candidates at one address have a zero-size box, so they are never compared
    individually.
    """
    counts = np.zeros_like(window_starts)
    latest = np.full_like(window_starts, -1)

    def record_matches(
        probes: np.ndarray, num_matches: np.ndarray, last_match: np.ndarray
    ) -> None:
        counts[probes] += num_matches
        latest[probes] = np.maximum(
            latest[probes], np.where(num_matches > 0, last_match, -1)
        )

    pending = [(probes, candidates)]
    while pending:
        probes, candidates = pending.pop()
        probe_coords = coords[:, probes]
        candidate_coords = coords[:, candidates]
        box_min = candidate_coords.min(axis=1, keepdims=True)
        box_max = candidate_coords.max(axis=1, keepdims=True)
        full_overlap = (
            _squared_norm(np.maximum(probe_coords - box_min, box_max - probe_coords))
            <= chord**2
        )
        partial_overlap = ~full_overlap & (
            _squared_norm(probe_coords - probe_coords.clip(box_min, box_max))
            <= chord**2
        )

        full_probes = probes[full_overlap]
        partial_probes = probes[partial_overlap]
        ends = np.searchsorted(candidates, full_probes)
        record_matches(
            full_probes,
            ends - np.searchsorted(candidates, window_starts[full_probes]),
            candidates[ends - 1],
        )
        if len(partial_probes) and len(candidates) <= LEAF_SIZE:
            leaf_indices = candidates[:, None]
            in_radius = (
                _squared_norm(
                    probe_coords[:, None, partial_overlap]
                    - candidate_coords[:, :, None]
                )
                <= chord**2
            )
            is_predecessor = (
                in_radius
                & (leaf_indices >= window_starts[partial_probes])
                & (leaf_indices < partial_probes)
            )
            record_matches(
                partial_probes,
                is_predecessor.sum(axis=0),
                (is_predecessor * leaf_indices).max(axis=0),
            )
        elif len(partial_probes):
            axis = np.argmax(box_max - box_min)
            is_left = (
                candidate_coords[axis] - box_min[axis]
                < box_max[axis] - candidate_coords[axis]
            )
            pending += [
                (partial_probes, candidates[is_left]),
                (partial_probes, candidates[~is_left]),
            ]
    return counts, latest


def _squared_norm(deltas: np.ndarray) -> np.ndarray:
    return sum(delta * delta for delta in deltas)

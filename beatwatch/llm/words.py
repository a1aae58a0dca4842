"""Executor-side helpers shared by the corpus operators: batch tokenisation and 64-bit hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 3_000_000


class Words(NamedTuple):
    """The words of a batch of texts in order, dictionary-encoded as indices into `vocabulary`."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and lower-case ASCII letters. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(tokens), 0)
    row_indices = pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    return Words(
        encoded.dictionary,
        word_ids,
        row_indices,
        np.bincount(row_indices, minlength=len(texts)),
    )


def slice_batch(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `max_bytes`, to bound task memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def splitmix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash 64-bit integers bijectively, using the SplitMix64 step and constants."""
    mixed = values.view(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)

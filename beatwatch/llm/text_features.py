"""Language-agnostic surface features of a full text, used to distinguish prose from junk."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatwatch.llm.words import slice_batch, run_starts, split_words

# Byte classes. Any ASCII byte not listed here counts as a symbol.
_BYTE_CLASSES = {
    "symbol_share": b"",
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
    "space_share": b" \t\r\v\f",
    "line_end_share": b"\n",
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_mean_word_length",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "stutter_share",
    "repeated_pair_share",
)
SHORT_WORD_BYTES = 3


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text, all zero for null or empty text."""
    texts = texts.fill_null("")
    features = np.zeros((len(texts), len(FEATURES)))
    for chunk in slice_batch(texts):
        features[chunk] = np.column_stack(
            [_byte_shares(texts[chunk]), *_word_features(texts[chunk])]
        )
    return features


def _byte_shares(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.zeros(256, int)
    for class_id, byte_values in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(byte_values)] = class_id
    counts = np.array(
        [
            np.bincount(np.frombuffer(text.as_buffer(), np.uint8), minlength=256)
            for text in texts
        ]
    )
    return (
        counts
        @ np.eye(len(_BYTE_CLASSES))[byte_to_class]
        / counts.sum(axis=1, keepdims=True).clip(min=1)
    )


def _word_features(texts: pa.Array) -> list[np.ndarray]:
    vocabulary, ids, rows, word_counts = split_words(texts)
    vocab_size = max(len(vocabulary), 1)
    divisors = word_counts.clip(min=1)

    def average_per_word(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)) / divisors

    lengths = pc.binary_length(vocabulary).to_numpy()[ids]
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[ids]
    row_word_keys, term_counts = np.unique(rows * vocab_size + ids, return_counts=True)
    max_term_counts = np.zeros(len(texts), int)
    np.maximum.at(max_term_counts, row_word_keys // vocab_size, term_counts)

    bigram_starts = np.flatnonzero(rows[1:] == rows[:-1])
    bigram_keys = np.sort(
        (rows[bigram_starts] * vocab_size + ids[bigram_starts]) * vocab_size
        + ids[bigram_starts + 1]
    )
    return [
        np.log1p(word_counts),
        np.log1p(average_per_word(rows, lengths)),
        average_per_word(rows, lengths <= SHORT_WORD_BYTES),
        average_per_word(rows, ~has_letter),
        average_per_word(row_word_keys // vocab_size),
        max_term_counts / divisors,
        average_per_word(
            rows[bigram_starts], ids[bigram_starts] == ids[bigram_starts + 1]
        ),
        average_per_word(
            np.delete(bigram_keys, run_starts(bigram_keys)) // vocab_size**2
        ),
    ]

"""Sentence splitting for the toxicity model: each is a small set of de-obfuscated words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from beatwatch.llm.words import run_starts, split_words

MAX_SENTENCE_WORDS = 16
MAX_WORD_LETTERS = 60

# Matches the space between two single letters, as in a word that is s p e l l e d out.
_SPACED_LETTERS_PATTERN = r" (?=\p{L}(?![\p{L}\p{N}]))(?<=(?<!\S)\p{L} )"


class Sentences(NamedTuple):
    """Distinct word `ids` per sentence, with sentence offsets (`starts`) and source text `rows`."""

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    rows: np.ndarray


def normalise_text(text_col: str) -> Column:
    """Prepare text for `split_sentences` by repairing UTF-8 and joining spaced-out letters."""
    return F.regexp_replace(F.make_valid_utf8(text_col), _SPACED_LETTERS_PATTERN, "")


def split_sentences(texts: pa.Array) -> Sentences:
    """Split on newlines and after `.`, `!` or `?`, normalising words to lower-case alphanumerics.

    Overlong sentences and words are split rather than truncated, so no text is skipped.
    """
    texts = pc.replace_substring(texts, "\n", ". ")
    words = split_words(texts)
    if (pc.max(pc.utf8_length(words.vocabulary)).as_py() or 0) > MAX_WORD_LETTERS:
        long_word_pattern = rf"([^\x20\x09-\x0D]{{{MAX_WORD_LETTERS}}})"
        words = split_words(
            pc.replace_substring_regex(texts, long_word_pattern, r"\1 ")
        )

    ends_sentence = pc.match_substring_regex(words.vocabulary, "[.!?]$").to_numpy(
        zero_copy_only=False
    )
    is_start = np.roll(ends_sentence[words.ids], 1)
    is_start[run_starts(words.rows)] = True
    positions = (
        np.arange(len(is_start)) - np.flatnonzero(is_start)[np.cumsum(is_start) - 1]
    )
    is_start = positions % MAX_SENTENCE_WORDS == 0

    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    normalised = normalised.dictionary_encode()
    packed_ids = np.sort(
        np.cumsum(is_start) << 32 | normalised.indices.to_numpy()[words.ids]
    )
    packed_ids = packed_ids[run_starts(packed_ids)]
    starts = run_starts(packed_ids >> 32)
    return Sentences(
        normalised.dictionary, packed_ids & (2**32 - 1), starts, words.rows[is_start]
    )

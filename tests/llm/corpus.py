"""Synthetic texts for the corpus operator tests, and edge cases every operator must handle."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from beatwatch.sources.tables import create_small_df

SYLLABLES = "ba ke di fo gu la me ni po ru sa te vi wo zu é ñ".split()
LONG_TEXT = "\n".join(
    " ".join(f"w{line}x{word}" for word in range(12)) for line in range(5000)
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row words lines key score size span hash seed count first salt copy_no".split()
)


def random_word(rng):
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))


def random_text(seed, num_words=60):
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        random_word(rng) + "." * (rng.random() < 0.12) for _ in range(num_words)
    )


def split_words(text):
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def documents(spark, texts):
    """Build a DataFrame from `texts`, with IDs starting at 0 unless given as (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def make_labels_df(spark, labels):
    return create_small_df(spark, enumerate(labels), "doc_id bigint, label int")


def with_conflicting_columns(df):
    extra_cols = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in extra_cols), "1 AS `a.b`"
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "Émile ÉMILE émile\u00a0x \U0001f600 a\x00b"),
    (6, LONG_TEXT),
    (7, "x" * 200_000),
    (8, random_text(8)),
    (8, random_text(8)),
    (8, random_text(9)),
    (None, random_text(10)),
    (-(2**63), random_text(11)),
]


def make_edge_case_documents(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))

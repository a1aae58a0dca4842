"""Five-stage pipeline that turns a raw corpus into shuffled training shards.

Each stage consumes the previous stage's output. All but the last preserve the `documents` schema;
the last returns the mixed corpus, with one row per sampled copy of a document. `sf_dir` is the
directory containing the `documents`, `labels` and `benchmark` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatwatch.llm.decontamination import drop_contaminated
from beatwatch.llm.documents import checkpoint_to_parquet
from beatwatch.llm.line_chunks import drop_repeated_lines
from beatwatch.llm.mixing import build_mixed_corpus
from beatwatch.llm.quality import drop_low_quality
from beatwatch.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    THRESHOLD,
    production_mixture,
    production_quality_model,
)
from beatwatch.llm.simhash import drop_near_duplicates
from beatwatch.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, or all documents if none is labelled.

    Null text is scored as empty text. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, production_quality_model(spark, docs, sf_dir), THRESHOLD
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks seen earlier in the corpus, and drop documents with no content left.

    Null and empty texts are kept. Duplicate rows are treated identically.
    """
    return drop_repeated_lines(docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each SimHash cluster.

    Null and empty texts form a single cluster. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its target share of words and assign the texts to shuffled shards.

    Null and empty texts are never sampled, duplicate rows count once, and a null source is treated
    as a separate source.
    """
    return build_mixed_corpus(docs, production_mixture(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs

"""Derive sentence-level labels from document-level labels.

Every sentence in a clean document is labelled clean. Most sentences in a toxic document are also
harmless, so only those containing the most discriminative words are labelled toxic.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwatch.llm.documents import checkpoint_to_parquet
from beatwatch.llm.sentences import normalise_text, split_sentences
from beatwatch.llm.words import slice_batch

STEM_LENGTHS = (5, 7)
# Assumed toxic fraction of documents containing an insult, and the minimum log-likelihood ratio
# (insult vs. neutral word) required to treat a stem as an insult.
INSULT_PURITY = 0.9
MIN_EVIDENCE = 5.0
CUES_PER_DOCUMENT = 5


def label_sentences(examples: DataFrame) -> DataFrame:
    """Convert examples (`text`, `label`) into labelled sentences (`words`, `label`, `cue`).

    `cue` is the word that caused a sentence to be labelled toxic. Single-sentence examples keep
    their label, and longer toxic examples with no cue produce no rows. Examples are deduplicated.
    """
    split_udf = F.arrow_udf(_sentence_lists, "array<array<string>>")
    distinct_examples = examples.select("text", "label").distinct()
    texts = distinct_examples.select(
        F.xxhash64("text").alias("example"),
        "label",
        split_udf(normalise_text("text")).alias("sentences"),
    )
    texts = checkpoint_to_parquet(texts, "sentences")
    clean_sentences = texts.filter("label = 0").selectExpr(
        "explode(sentences) AS words", "label"
    )
    return _select_toxic_sentences(texts).unionByName(
        clean_sentences, allowMissingColumns=True
    )


def _select_toxic_sentences(texts: DataFrame) -> DataFrame:
    num_toxic, num_examples = texts.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    base_rate = min((num_toxic + 1) / (num_examples + 2), 0.5)
    toxic_llr = math.log(INSULT_PURITY / base_rate)
    clean_llr = math.log((1 - INSULT_PURITY) / (1 - base_rate))
    stems = F.flatten(F.transform(F.array_distinct(F.flatten("sentences")), _stems))
    stem_evidence = (
        texts.select("label", F.explode(F.array_distinct(stems)).alias("stem"))
        .groupBy("stem")
        .agg(
            (F.sum("label") * toxic_llr + F.sum(1 - F.col("label")) * clean_llr).alias(
                "evidence"
            )
        )
    )
    cues = (
        texts.filter("label = 1")
        .selectExpr(
            "example", "size(sentences) = 1 AS alone", "explode(sentences) AS words"
        )
        .withColumn("cue", F.explode("words"))
        .withColumn("stem", F.explode(F.array_distinct(_stems(F.col("cue")))))
        .join(stem_evidence, "stem")
        .filter(f"alone OR evidence >= {MIN_EVIDENCE}")
        .groupBy("example", "cue")
        .agg(
            F.max("evidence").alias("evidence"),
            F.min(F.array_sort("words")).alias("words"),
        )
    )
    evidence_window = Window.partitionBy("example").orderBy(F.desc("evidence"), "cue")
    ranked_cues = cues.select(
        "*",
        F.row_number().over(evidence_window).alias("rank"),
        F.first("evidence").over(evidence_window).alias("best"),
    )
    # Drop much weaker cues: they are usually just words shared by near duplicates of a toxic document.
    is_strong_cue = f"rank <= {CUES_PER_DOCUMENT} AND evidence >= greatest(best / 3, {MIN_EVIDENCE})"
    toxic_sentences = ranked_cues.filter(f"rank = 1 OR {is_strong_cue}").selectExpr(
        "words", "1 AS label", "cue"
    )
    return checkpoint_to_parquet(toxic_sentences, "toxic-sentences")


def _stems(word: Column) -> Column:
    return F.array(word, *(F.left(word, F.lit(length)) for length in STEM_LENGTHS))


def _sentence_lists(texts: pa.Array) -> pa.Array:
    arrays = []
    for chunk in slice_batch(texts):
        vocabulary, ids, starts, rows = split_sentences(texts[chunk])
        words = vocabulary.take(ids).cast(pa.string())
        sentences = pa.ListArray.from_arrays(
            np.append(starts, len(ids)).astype(np.int32), words
        )
        text_offsets = np.searchsorted(rows, np.arange(len(texts[chunk]) + 1)).astype(
            np.int32
        )
        arrays.append(pa.ListArray.from_arrays(text_offsets, sentences))
    return pa.concat_arrays(arrays)

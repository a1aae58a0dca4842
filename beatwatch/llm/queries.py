"""Queries that run each corpus operator on a full source table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.llm.additive_model import AdditiveModel
from beatwatch.llm.chats import format_chats
from beatwatch.llm.decontamination import contamination_report, count_skipped_items
from beatwatch.llm.documents import in_fold, limit_text_batches
from beatwatch.llm.language_model import bloom_scores, fit_bloom_model, unigram_scores
from beatwatch.llm.line_chunks import dedup_line_chunks
from beatwatch.llm.mixing import Mixture, plan_mixture
from beatwatch.llm.neighbours import build_index, search
from beatwatch.llm.quality import fit_quality_model, quality_score
from beatwatch.llm.simhash import find_near_duplicate_groups
from beatwatch.llm.token_counts import count_tokens
from beatwatch.llm.toxicity import fit_toxicity_model, toxicity_scores
from beatwatch.llm.url_filter import filter_urls
from beatwatch.llm.url_rules import Rule
from beatwatch.sources.tables import Source, read_table

# Decision threshold: classifiers predict label 1 at or above this score.
THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every document with a Bloom-filter language model trained on 6/7 of the corpus.

    Along with `score`, the output has exact token counts and `base_score`, a unigram baseline with
    add-one smoothing.
    """
    limit_text_batches(spark)
    docs = read_table(spark, source, "documents")
    held_out = in_fold(7, 2)
    counts = count_tokens(docs.filter(~held_out))
    scores = unigram_scores(docs, counts).join(
        bloom_scores(docs, fit_bloom_model(counts)), "doc"
    )
    return scores.withColumn("doc_id", F.col("doc.doc_id")).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(counts.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mixture(spark: SparkSession, source: Source) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    mixture = production_mixture(read_table(spark, source, "documents"))
    usage_by_doc = mixture.draws.groupBy("doc").agg(
        F.sum("taken").alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )
    return mixture.documents.join(usage_by_doc, "doc", "left").selectExpr(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0L) AS taken",
        "source",
        "coalesce(shards, array()) AS shards",
    )


def document_toxicity(spark: SparkSession, source: Source) -> DataFrame:
    """Score every document for toxicity, training on 75% of the labelled documents."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(4, 2)
    model = fit_toxicity_model(docs, _training_labels(spark, source, "toxic", held_out))
    return _format_predictions(toxicity_scores(docs, model), held_out)


def deduplicated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return every document, removing line chunks that already occur earlier in the corpus."""
    return dedup_line_chunks(read_table(spark, source, "documents")).drop("row")


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Allow or block each page by URL rule, falling back to similarity to rule-matched pages."""
    return filter_urls(read_table(spark, source, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether and where each document contains a benchmark passage.

    `skipped_items` is a constant column counting the benchmark items too short to match.
    """
    docs = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")
    num_skipped = F.lit(count_skipped_items(benchmark)).cast("bigint")
    return contamination_report(docs, benchmark).withColumn(
        "skipped_items", num_skipped
    )


def formatted_chats(spark: SparkSession, source: Source) -> DataFrame:
    """Render conversations, dropping any that are a prefix or duplicate of another."""
    return format_chats(read_table(spark, source, "conversations"))


def simhash_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, source, "documents")
    return find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).selectExpr(
        "doc.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "first.doc_id AS component_id",
    )


def nearest_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    vectors = read_table(spark, source, "embeddings")
    neighbours = search(
        build_index(vectors, k=10), vectors.filter("vec_id % 100 = 0"), k=10
    )
    return neighbours.select(
        "query_id", "rank", "vec_id", F.col("distance").alias("score")
    )


def document_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Score every document for quality, training on 80% of the labelled documents."""
    docs = read_table(spark, source, "documents")
    score = quality_score("text", production_quality_model(spark, docs, source))
    return _format_predictions(
        docs.select("doc_id", score.alias("score")), _quality_test_fold()
    )


def production_quality_model(
    spark: SparkSession, docs: DataFrame, source: Source
) -> AdditiveModel:
    """Fit the quality model on `docs` with the source's labels, holding out 20% for testing."""
    return fit_quality_model(
        docs, _training_labels(spark, source, "quality", _quality_test_fold())
    )


def production_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture with source weights cycling 3, 1, 2, a 150% word budget and up to 2 epochs."""
    return plan_mixture(docs, weights=(3, 1, 2), volume=1.5, max_epochs=2)


def _quality_test_fold() -> Column:
    return in_fold(5, 0)


def _training_labels(
    spark: SparkSession, source: Source, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, source, "labels")
    return labels.filter(~held_out).select("doc_id", F.col(label_col).alias("label"))


def _format_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)

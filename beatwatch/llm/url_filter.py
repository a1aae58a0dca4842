"""URL filtering by the likelihood ratio of two character language models, in pure Spark SQL.

One variable-order Markov model is trained on rejected URLs and one on accepted URLs. Each
interpolates contexts of all lengths with Witten-Bell smoothing, up to the longest that meets a
minimum count. A URL's `ratio` is the per-character log-likelihood ratio of the two models. A holdout
set of labelled URLs calibrates it into a probability.

Characters are normalised to a small alphabet. This bounds the model size regardless of the number of
URLs, so it can be broadcast and each URL's n-grams are aggregated in the task that reads them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwatch.llm.url_rules import Rule, match_rule, extract_host, extract_path
from beatwatch.operators.frames import with_columns_no_pushdown
from beatwatch.workspace import checkpoint

# An n-gram is a character plus the three before it. With 26 letters, one digit, nine punctuation
# marks and start, end and unknown tokens, there are at most 39 ** 4, or 2.3 million, n-grams.
GRAM_LENGTH = 4
PREDICTED_SYMBOLS = 38
CALIBRATION_FOLDS = 5
MIN_VARIANCE = 1e-4

_CLASS_NAMES = ("rejected", "accepted")


@dataclass(frozen=True)
class Calibration:
    """Linear mapping from a log-likelihood ratio to the log odds of rejection."""

    slope: float = 1.0
    intercept: float = 0.0


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5
) -> DataFrame:
    """Classify each `url` by rule, falling back to a model trained on the rule-labelled URLs.

    Returns each page's `page_id`, `host`, `path`, the matching `rule` or null, the `verdict` (allow
    or block), the model's `ratio` and `block_chance`, and its `url`. The model blocks a URL when
    `block_chance` exceeds `threshold`.

    A null or empty URL matches no rule and is scored as an empty string. If the rules block
    nothing, neither does the model. Rows are deduplicated, null ids are kept, other columns are
    ignored, and empty input gives empty output.
    """
    url = F.col("url")
    parsed = with_columns_no_pushdown(
        pages.select("page_id", "url"), host=extract_host(url), path=extract_path(url)
    )
    rule_matches = with_columns_no_pushdown(
        parsed, fit=match_rule(F.col("host"), F.col("path"), rules)
    )
    labelled = rule_matches.selectExpr(
        "page_id", "url", "fit", "fit.verdict = 'block' AS rejected"
    )
    model_verdict = F.when(F.col("block_chance") > threshold, "block").otherwise(
        "allow"
    )
    return score_urls(labelled).select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", model_verdict).alias("verdict"),
        "ratio",
        "block_chance",
        "url",
    )


def score_urls(urls: DataFrame, min_context_count: int = 3) -> DataFrame:
    """Train on the labelled rows and add `ratio` and `block_chance` to all distinct rows.

    The label `rejected` is true, false or null. A context needs `min_context_count` occurrences.
    """
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    train_label = F.when(~is_holdout, F.col("rejected"))
    counts = (
        _explode_ngrams(urls.select("url", train_label.alias("rejected")))
        .groupBy("gram")
        .agg(
            *map(
                F.expr,
                ["count_if(row.rejected) rejected", "count_if(!row.rejected) accepted"],
            )
        )
    )
    model = F.broadcast(
        checkpoint(_ngram_log_ratios(checkpoint(counts), min_context_count))
    )

    def with_ratio(df: DataFrame) -> DataFrame:
        return (
            _explode_ngrams(df)
            .join(model, "gram")
            .groupBy("row")
            .agg(F.avg("ratio").alias("ratio"))
        )

    labelled = urls.filter("rejected IS NOT NULL").select("url", "rejected")
    calibration = _calibrate(
        with_ratio(labelled.filter(is_holdout)).select("row.rejected", "ratio")
    )
    block_prob = 1 / (
        1 + F.exp(-calibration.slope * F.col("ratio") - calibration.intercept)
    )
    if labelled.filter("rejected").isEmpty():
        block_prob = F.lit(0.0)
    row = (
        F.col("row")
        .withField("ratio", F.col("ratio"))
        .withField("block_chance", block_prob)
    )
    return with_ratio(urls).select(row.alias("row")).select("row.*")


def _explode_ngrams(urls: DataFrame) -> DataFrame:
    """Return one (`row`, `gram`) pair per n-gram of each row's URL, including the end token."""
    digits_normalised = F.regexp_replace(
        F.lower(F.coalesce("url", F.lit(""))), "[0-9]", "0"
    )
    normalised = F.regexp_replace(digits_normalised, "[^a-z0./:?=&#_-]", "*")
    padded = F.concat(F.lit("^" * (GRAM_LENGTH - 1)), normalised, F.lit("$")).cast(
        "binary"
    )
    df = with_columns_no_pushdown(
        urls.select(F.struct("*").alias("row"), "url"), marked=padded
    )
    starts = F.explode(F.sequence(F.lit(1), F.length("marked") - GRAM_LENGTH + 1))
    ngram = F.substring("marked", F.col("start"), GRAM_LENGTH).cast("string")
    return df.select("row", "marked", starts.alias("start")).select(
        "row", ngram.alias("gram")
    )


def _ngram_log_ratios(counts: DataFrame, min_context_count: int) -> DataFrame:
    """Return the log `ratio` of the two models' probabilities for each `gram`'s last character."""
    suffixes = counts.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(GRAM_LENGTH)))
    )
    suffixes = suffixes.withColumn("ending", F.right("gram", "length"))
    totals = suffixes.groupBy("ending", "length").agg(
        *(F.sum(label).alias(label) for label in _CLASS_NAMES)
    )
    context_window = Window.partitionBy(F.left("ending", F.col("length") - 1))

    def smoothing_terms(label: str) -> Column:
        """Return a context's discounted probability (`own`) and backoff weight (`leaves`)."""
        total = F.sum(label).over(context_window)
        num_distinct = F.count_if(F.col(label) > 0).over(context_window)
        meets_min_count = total >= max(min_context_count, 1)
        discounted_prob = F.when(
            meets_min_count, F.col(label) / (total + num_distinct)
        ).otherwise(0.0)
        backoff_weight = F.when(
            meets_min_count, num_distinct / (total + num_distinct)
        ).otherwise(1.0)
        return F.struct(
            discounted_prob.alias("own"), backoff_weight.alias("leaves")
        ).alias(label)

    def interpolated_prob(label: str) -> Column:
        uniform = F.lit(1 / PREDICTED_SYMBOLS)
        return F.aggregate(
            f"steps.{label}", uniform, lambda acc, x: x["own"] + x["leaves"] * acc
        )

    terms = totals.select("ending", *map(smoothing_terms, _CLASS_NAMES))
    return (
        suffixes.select("gram", "length", "ending")
        .join(terms, "ending")
        .groupBy("gram")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", *_CLASS_NAMES))).alias(
                "steps"
            )
        )
        .select(
            "gram",
            F.log(interpolated_prob("rejected") / interpolated_prob("accepted")).alias(
                "ratio"
            ),
        )
    )


def _calibrate(ratios: DataFrame) -> Calibration:
    """Fit a calibration to the ratios by linear discriminant analysis.

    Falls back to the identity if a class is missing or rejected URLs do not have the higher mean.
    """
    moments = ratios.groupBy("rejected").agg(
        F.count("*"), F.avg("ratio"), F.var_pop("ratio")
    )
    class_stats = {rejected: summary for rejected, *summary in moments.collect()}
    if len(class_stats) < 2 or class_stats[True][1] <= class_stats[False][1]:
        return Calibration()
    (pos_count, pos_mean, pos_var), (neg_count, neg_mean, neg_var) = (
        class_stats[True],
        class_stats[False],
    )
    pooled_var = max(
        (pos_count * pos_var + neg_count * neg_var) / (pos_count + neg_count),
        MIN_VARIANCE,
    )
    slope = (pos_mean - neg_mean) / pooled_var
    return Calibration(
        slope, math.log(pos_count / neg_count) - slope * (pos_mean + neg_mean) / 2
    )

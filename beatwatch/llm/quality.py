"""Document quality classifier: an additive model of lookup tables over surface text features.

Spark extracts features from a bounded sample of labelled documents, and the tables are fitted by
boosting on that small matrix. Scoring is a single pass over the corpus with no shuffle.

Null text is scored as empty text, whose features are all zero. Duplicate rows and rows with null
ids are scored normally. Only the text column is used, and empty input produces empty output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwatch.llm.additive_model import AdditiveModel, fit_additive_model
from beatwatch.llm.documents import sample_labelled_docs
from beatwatch.llm.text_features import FEATURES, extract_text_features


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> AdditiveModel:
    """Fit the model on at most `max_examples` documents with `label` 1 (good) or 0 (bad).

    Null labels and labels with no matching document are ignored. With only one class, every score
    is roughly the fraction of good examples; with no examples, every score is 0.5.
    """
    features_col = F.arrow_udf(_extract_feature_arrays, "array<double>")("text")
    examples = sample_labelled_docs(docs, labels, max_examples).withColumn(
        "values", features_col
    )
    table = (
        examples.groupBy("doc_id", "label")
        .agg(F.min("values").alias("values"))
        .toArrow()
    )
    table = table.sort_by("doc_id")
    features = np.array(table["values"].to_pylist()).reshape(-1, len(FEATURES))
    return fit_additive_model(features, table["label"].to_numpy())


def quality_score(text_col: str, model: AdditiveModel) -> Column:
    """Return the predicted probability that the full text is of good quality."""

    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(model.chances(extract_text_features(texts)))

    return F.arrow_udf(predict_proba, "double")(text_col)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float
) -> DataFrame:
    """Keep rows with a quality score of at least `threshold`, preserving all columns."""
    return docs.filter(quality_score("text", model) >= threshold)


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

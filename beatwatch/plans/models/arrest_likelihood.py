"""Predict the probability that an incident results in an arrest.

The arrest rate per crime type is the baseline. A logistic regression adjusts it for location type,
district, time and whether the case is domestic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.functions.fields import is_arrest
from beatwatch.operators.incidents import current_incidents, parse_occurred_at
from beatwatch.operators.joins import join_lookup
from beatwatch.sources.tables import Source, read_table
from beatwatch.workspace import checkpoint

TEXT_FEATURES = ("primary_type", "location_description", "domestic", "district")
TIME_FEATURES = dict(
    part_of_day="string(hour(occurred_at) div 3)",
    weekend="string(weekday(occurred_at) >= 5)",
)
FEATURES = (*TEXT_FEATURES, *TIME_FEATURES)

NUM_HASHED_FEATURES = 2**14
# Prior standard deviation of a feature's coefficient, in log-odds.
TYPICAL_EFFECT = 0.25
MIN_PROBABILITY = 1e-6


def arrest_likelihood_model(spark: SparkSession, source: Source) -> DataFrame:
    """Train the arrest model on earlier years and score the latest year's incidents."""
    label = is_arrest().cast("int").alias("label")
    incidents = read_table(spark, source, "incidents")
    labelled = checkpoint(
        parse_occurred_at(
            current_incidents(incidents, *TEXT_FEATURES, "date_text", label)
        )
    )
    year = F.year("occurred_at")
    latest_year = labelled.agg(F.max(year)).first()[0]
    model = ArrestModel.fit(labelled.filter(year < latest_year))
    scored = model.score(labelled.filter(year == latest_year))
    return scored.select("incident_id", "label", "probability")


@dataclass(frozen=True)
class ArrestModel:
    """Smoothed arrest odds by crime type, with a regression correction if both classes occur."""

    type_odds: DataFrame
    correction: PipelineModel | None

    @classmethod
    def fit(cls, incidents: DataFrame) -> ArrestModel:
        """Fit the model on incidents with `TEXT_FEATURES`, `occurred_at` and a 0/1 `label`."""
        # Aggregate identical examples into weighted rows so iteration cost does not grow with data.
        examples = checkpoint(
            _with_time_features(incidents).groupBy(*FEATURES, "label").count()
        )
        class_count_exprs = [
            F.expr("coalesce(sum(count * label), 0) AS arrests"),
            F.expr("coalesce(sum(count * (1 - label)), 0) AS others"),
        ]
        counts_by_type = checkpoint(
            examples.groupBy("primary_type").agg(*class_count_exprs)
        )
        type_odds = counts_by_type.selectExpr(
            "primary_type", "(arrests + 1) / (others + 1) AS odds"
        )
        class_counts = examples.agg(*class_count_exprs).first()
        if not (class_counts.arrests and class_counts.others):
            return cls(type_odds, None)

        hasher = FeatureHasher(
            numFeatures=NUM_HASHED_FEATURES,
            inputCols=["log_odds", *FEATURES],
            outputCol="features",
        )
        regression = LogisticRegression(
            weightCol="count",
            probabilityCol="chances",
            regParam=1 / (TYPICAL_EFFECT**2 * sum(class_counts)),
            standardization=False,
            maxIter=50,
            tol=1e-4,
        )
        correction = Pipeline(stages=[hasher, regression]).fit(
            _with_odds(examples, type_odds)
        )
        return cls(type_odds, correction)

    def score(self, incidents: DataFrame) -> DataFrame:
        """Add an arrest `probability` column. Null and unseen feature values get no correction."""
        df = _with_odds(_with_time_features(incidents), self.type_odds)
        probability = F.expr("odds / (1 + odds)")
        if self.correction is not None:
            df = self.correction.transform(df)
            probability = vector_to_array("chances")[1]
        clipped = F.least(
            F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
        )
        return df.select(*incidents.columns, clipped.alias("probability"))


def _with_time_features(incidents: DataFrame) -> DataFrame:
    return incidents.withColumns(
        {name: F.expr(expr) for name, expr in TIME_FEATURES.items()}
    )


def _with_odds(df: DataFrame, type_odds: DataFrame) -> DataFrame:
    # Wrap the crime type in a struct to make the join key null-safe.
    join_key = "struct(primary_type) AS wrapped"
    odds_lookup = type_odds.selectExpr(join_key, "odds")
    joined = join_lookup(
        df.selectExpr("*", join_key), odds_lookup, ["wrapped"], "left"
    ).fillna({"odds": 1.0})
    # Scale by 10 so this feature's coefficient stays small and regularisation barely affects it.
    return joined.withColumn("log_odds", F.expr("10 * ln(odds)"))

"""Impute missing incident districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.functions.fields import is_non_empty
from beatwatch.operators.incidents import current_incidents
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.nearest_label import assign_nearest_labels
from beatwatch.operators.places import COORDINATE_COLUMNS, filter_valid_locations
from beatwatch.sources.tables import Source, read_table
from beatwatch.workspace import checkpoint

WELL_FORMED_DISTRICT = r"^[0-9]{3}\z"


def infer_missing_district(
    spark: SparkSession, source: Source, *, squares_per_radius: int = 8
) -> DataFrame:
    """Impute each missing district from the nearest incident with a well-formed district code.

    Nearest-neighbour search handles boundaries of any shape without needing boundary data.
    `squares_per_radius` is the number of grid cells per current search radius; higher values give
    a finer grid but run slower.
    """
    incidents_df = read_table(spark, source, "incidents")
    points_df = checkpoint(
        filter_valid_locations(
            current_incidents(incidents_df, "district", *COORDINATE_COLUMNS)
        )
    )
    labelled_df = points_df.filter(F.col("district").rlike(WELL_FORMED_DISTRICT))
    reference_df = labelled_df.selectExpr(
        *COORDINATE_COLUMNS, "district AS inferred_district"
    )
    unlabelled_df = points_df.filter(~is_non_empty("district")).select(
        "incident_id", *COORDINATE_COLUMNS
    )
    inferred_df = assign_nearest_labels(
        unlabelled_df, reference_df, "inferred_district", squares_per_radius
    )
    return join_lookup(unlabelled_df, inferred_df, COORDINATE_COLUMNS).select(
        *unlabelled_df.columns, "inferred_district"
    )

"""Compare crime counts with other sources. Sources are always aggregated before any join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwatch.functions.measures import percentage
from beatwatch.operators.frames import union_by_name


def compare_counts(
    keys: Sequence[str], flags: Sequence[str] = (), **sources: DataFrame
) -> DataFrame:
    """Return one row per key in any source, with a row count column named after each source.

    This is a null-safe full outer join of the counts in a single shuffle. `flags` lists boolean
    columns from any source, whose true values are counted in the same scan.
    """
    tagged = union_by_name(
        df.selectExpr(
            *keys, f"true AS {name}", *(flag for flag in flags if flag in df.columns)
        )
        for name, df in sources.items()
    )
    return tagged.groupBy(*keys).agg(
        *(F.count_if(name).alias(name) for name in (*sources, *flags))
    )


def count_by_inferred_district(
    side_df: DataFrame, side_key: str, incidents: DataFrame, incident_key: str
) -> DataFrame:
    """Count `side_df` rows as `side_count` per `district`, inferred from incidents by join key.

    Each key maps to the most frequent district among its incidents, with ties going to the lowest.
    Rows with a null, empty or unmapped key count under the null district. Keys match as strings.
    """
    key_districts = incidents.select(
        F.col(incident_key).cast("string").alias("key"), "district"
    )
    district_counts = (
        key_districts.filter("key <> '' AND district IS NOT NULL")
        .groupBy("key", "district")
        .count()
    )
    district_lookup = district_counts.groupBy("key").agg(
        F.expr("min_by(district, (-count, district)) AS district")
    )
    side_counts = side_df.groupBy(F.col(side_key).cast("string").alias("key")).count()
    joined = side_counts.join(district_lookup, "key", "left")
    return joined.groupBy("district").agg(F.sum("count").alias("side_count"))


def with_side_count(totals: DataFrame, side_df: DataFrame, count_col: str) -> DataFrame:
    """Inner join the district totals to the row counts of `side_df`, matching districts exactly.

    If `side_df` has no district column, all districts are kept and the count is null.
    """
    if "district" not in side_df.columns:
        return totals.withColumn(count_col, F.lit(None).cast("bigint"))
    return totals.join(
        side_df.groupBy("district").agg(F.count("*").alias(count_col)), "district"
    )


def arrest_comparison(counts: DataFrame) -> DataFrame:
    """Build the `correlations` table: non-null districts with arrests and their unrounded rate."""
    with_arrests = counts.filter("district IS NOT NULL AND arrest_count > 0")
    return with_arrests.withColumn(
        "arrest_rate", percentage("arrest_count", "crime_count")
    )

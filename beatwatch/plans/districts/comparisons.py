"""Compare crime with arrests, violence and registered offenders. Sources are not deduplicated."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.functions.fields import is_arrest, parse_integer
from beatwatch.functions.json_text import to_json_document
from beatwatch.functions.measures import arrest_rate, percentage
from beatwatch.operators.comparisons import (
    arrest_comparison,
    compare_counts,
    count_by_inferred_district,
    with_side_count,
)
from beatwatch.operators.frames import union_with_label, get_top_n
from beatwatch.operators.incidents import crime_totals
from beatwatch.schemas import CORRELATIONS, LONG_CORRELATIONS
from beatwatch.sources.console import preview_sections
from beatwatch.sources.stores import Target, open_store
from beatwatch.sources.tables import Source, read_table
from beatwatch.workspace import checkpoint

log = logging.getLogger(__name__)

LISTED_DISTRICTS = 15

_COUNTED_TABLES = dict(
    crime_count="incidents", violence_count="violence", offender_count="offenders"
)
_TITLES = dict(
    arrests="Crimes, arrests and arrest rate",
    violence="Crimes, violence records and arrest rate",
    offenders="Crimes, registered offenders and crimes per offender",
)


def district_comparison_job(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Compare each district's crimes with its arrests, violence records and registered offenders.

    Districts are matched as exact strings and appear in a comparison only if both sides have rows.
    The comparisons are printed, and the arrest comparison overwrites the `correlations` table.
    """
    counts = checkpoint(count_by_district(spark, source))
    open_store(spark, target).replace(CORRELATIONS, arrest_comparison(counts))
    comparisons = _unpivot_comparisons(
        counts,
        arrests=("arrest_count", percentage("arrest_count", "crime_count")),
        violence=("violence_count", arrest_rate("arrest_count", "crime_count")),
        offenders=("offender_count", _crime_per_offender()),
    )
    preview_sections(comparisons, _TITLES, "comparison", "district", LISTED_DISTRICTS)
    return comparisons


def correlation_table(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rebuild `correlations` in long format: a row per comparison and district, counts as JSON."""
    comparisons = _unpivot_comparisons(
        checkpoint(count_by_district(spark, source)),
        crime_vs_arrests=("arrest_count", percentage("arrest_count", "crime_count")),
        crime_vs_violence=("violence_count", F.expr("double(violence_count)")),
        crime_per_offender=("offender_count", _crime_per_offender()),
    )
    correlations = comparisons.select(
        F.col("comparison").alias("correlation_type"),
        F.col("district").alias("district_text"),
        parse_integer("district").alias("district"),
        F.col("measure").alias("value"),
        to_json_document("crime_count", "other_count").alias("metadata"),
    )
    open_store(spark, target).replace(LONG_CORRELATIONS, correlations)
    return correlations


def side_table_comparison(
    spark: SparkSession,
    source: Source,
    *,
    side_tables: Sequence[str] = ("violence", "offenders", "arrests"),
) -> DataFrame:
    """Compare the top districts by crime count with their row counts in each side table.

    If a side table has no district column, log a warning and return only crime metrics for it.
    """
    totals = checkpoint(
        crime_totals(read_table(spark, source, "incidents"), "district")
    )
    comparisons = {
        name: get_top_districts_with_side_counts(spark, source, totals, name)
        for name in side_tables
    }
    return union_with_label("side_table", comparisons).select(
        "side_table",
        "position",
        "district",
        "total_crimes",
        "side_count",
        "arrest_rate",
    )


def side_key_comparison(
    spark: SparkSession,
    source: Source,
    *,
    sides: Sequence[str] = (
        "offenders:block",
        "violence:case_number",
        "arrests:case_number",
    ),
) -> DataFrame:
    """Compare district crime counts with side tables that share a join key with the incidents.

    Each entry in `sides` is `TABLE:KEY`, or `TABLE:KEY:INCIDENT_KEY` if the column names differ.
    Each row is assigned to the district with the most incidents for its key, ignoring its own
    district value. Unmatched rows are counted under a null district.
    """
    incidents = read_table(spark, source, "incidents")
    side_counts = {}
    for spec in sides:
        table_name, *join_keys = spec.split(":")
        if len(join_keys) not in (1, 2):
            raise ValueError(
                f"Expected TABLE:KEY or TABLE:KEY:INCIDENT_KEY, not {spec}"
            )
        side_df = read_table(spark, source, table_name)
        side_counts[table_name] = count_by_inferred_district(
            side_df, join_keys[0], incidents, join_keys[-1]
        )
    crime_counts = incidents.groupBy("district").agg(F.count("*").alias("crime_count"))
    joined = union_with_label("side_table", side_counts).join(
        crime_counts, "district", "left"
    )
    ratio_sql = "crime_count / side_count AS crime_per_record"
    return joined.selectExpr(
        "side_table", "district", "side_count", "crime_count", ratio_sql
    )


def district_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Combine counts from all sources by district number, keeping districts found in any source.

    Unlike in the comparisons, districts are normalized to integers, so `007`, `7` and 7 all match.
    """
    extra_tables = dict(alert_count="stored_alerts", station_count="stations")
    tables = _read_tables(spark, source, **_COUNTED_TABLES, **extra_tables)
    district_number = parse_integer("district")
    normalized = {
        name: df.withColumn("district", district_number) for name, df in tables.items()
    }
    counts = _counts_with_arrests(normalized)
    stations = tables["station_count"].groupBy(district_number.alias("district"))
    station_names = stations.agg(
        F.min_by("station_name", "district").alias("station_name")
    )
    return counts.join(station_names, "district", "left").select(
        "district",
        "station_name",
        "crime_count",
        "arrest_count",
        "violence_count",
        "offender_count",
        "alert_count",
        _crime_per_offender().alias("crime_per_offender"),
    )


def crime_per_offender_by_block(spark: SparkSession, source: Source) -> DataFrame:
    """Compare crime, violence and registered offender counts at block level."""
    counts = compare_counts(["block"], **_read_tables(spark, source, **_COUNTED_TABLES))
    return counts.filter("block IS NOT NULL").withColumn(
        "crime_per_offender", _crime_per_offender()
    )


def violence_case_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each violence record's district against incidents with the same case number.

    The comparisons match districts as strings. For each district in the violence table, this
    reports how many records they misattribute and whether the mismatch is only in formatting.
    """
    victim_counts = (
        read_table(spark, source, "violence").groupBy("case_number", "district").count()
    )
    incidents = read_table(spark, source, "incidents").filter("case_number <> ''")
    case_districts = incidents.selectExpr(
        "case_number", "district AS filed_under", "true AS is_known"
    )
    match_conditions = dict(
        same_district=F.expr("district = filed_under"),
        spelled_differently=parse_integer("district") == parse_integer("filed_under"),
        other_district=F.col("is_known"),
        unknown_case=F.lit(True),
    )
    best_matches = (
        victim_counts.join(case_districts.distinct(), "case_number", "left")
        .groupBy(*victim_counts.columns)
        .agg(
            F.min(F.array_position(F.array(*match_conditions.values()), True)).alias(
                "best_grade"
            )
        )
    )
    aggs = (
        F.expr(f"sum(if(best_grade = {rank}, count, 0)) AS {name}")
        for rank, name in enumerate(match_conditions, start=1)
    )
    return best_matches.groupBy("district").agg(
        F.sum("count").alias("violence_count"), *aggs
    )


def count_by_district(spark: SparkSession, source: Source) -> DataFrame:
    """Count crimes, arrests, violence records and offenders per non-null district with crimes."""
    counts = _counts_with_arrests(_read_tables(spark, source, **_COUNTED_TABLES))
    return counts.filter("district IS NOT NULL AND crime_count > 0")


def get_top_districts_with_side_counts(
    spark: SparkSession, source: Source, totals: DataFrame, table_name: str
) -> DataFrame:
    """Return the highest-crime districts in the side table, with its row counts as `side_count`."""
    side_df = read_table(spark, source, table_name)
    if "district" not in side_df.columns:
        log.warning(
            "The table %s has no district column; giving the crime figures alone",
            table_name,
        )
    joined = with_side_count(totals, side_df, "side_count")
    return get_top_n(joined, LISTED_DISTRICTS, F.desc("total_crimes"), "district")


def _read_tables(
    spark: SparkSession, source: Source, **tables: str
) -> dict[str, DataFrame]:
    return {
        count_col: read_table(spark, source, table)
        for count_col, table in tables.items()
    }


def _counts_with_arrests(tables: dict[str, DataFrame]) -> DataFrame:
    crimes = tables["crime_count"].withColumn("arrest_count", is_arrest())
    return compare_counts(
        ["district"], ["arrest_count"], **tables | dict(crime_count=crimes)
    )


def _crime_per_offender() -> Column:
    return F.try_divide("crime_count", "offender_count")


def _unpivot_comparisons(
    counts: DataFrame, **comparisons: tuple[str, Column]
) -> DataFrame:
    """Unpivot to one row per district and comparison, given (count column, measure) pairs."""
    comparison_dfs = {
        name: counts.select(
            "district",
            "crime_count",
            F.col(count_col).alias("other_count"),
            measure.alias("measure"),
        )
        for name, (count_col, measure) in comparisons.items()
    }
    return union_with_label("comparison", comparison_dfs).filter("other_count > 0")

"""Correlations between district-level measures, computed from aggregated counts."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwatch.functions.measures import pearson, percentage
from beatwatch.operators.comparisons import compare_counts
from beatwatch.operators.frames import union_by_name, union_with_label, get_top_n
from beatwatch.operators.incidents import crime_totals, parse_occurred_at
from beatwatch.plans.districts.comparisons import (
    LISTED_DISTRICTS,
    get_top_districts_with_side_counts,
    count_by_district,
)
from beatwatch.schemas import Table
from beatwatch.sources.console import preview_sections
from beatwatch.sources.stores import Target, open_store
from beatwatch.sources.tables import Source, read_table
from beatwatch.workspace import checkpoint

CORRELATION_REPORT = Table(
    "correlation_report",
    dict(
        section="string",
        position="int",
        district="string",
        total_crimes="bigint",
        total_arrests="bigint",
        arrest_rate="double",
        violence_count="bigint",
        pearson_r="double",
    ),
)
MEASURES = (
    "arrest_count",
    "arrest_rate",
    "crime_count",
    "offender_count",
    "violence_count",
)

_TITLES = dict(
    top_rates="Districts with the highest arrest rate",
    violence="Busiest districts and their violence records",
    pearson="Correlation of the districts' crimes and arrests",
)


def district_correlation_report(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Report top district arrest rates, crime vs. violence and the crime-arrest correlation.

    The report is printed and stored as `correlation_report`.
    """
    totals = checkpoint(
        crime_totals(read_table(spark, source, "incidents"), "district")
    )
    violence = get_top_districts_with_side_counts(spark, source, totals, "violence")
    coefficient = pearson("total_crimes", "total_arrests").alias("pearson_r")
    sections = dict(
        top_rates=get_top_n(
            totals, LISTED_DISTRICTS, F.desc("arrest_rate"), "district"
        ),
        violence=violence.withColumnRenamed("side_count", "violence_count"),
        pearson=totals.agg(F.lit(1).alias("position"), coefficient),
    )
    store = open_store(spark, target)
    report = store.replace(CORRELATION_REPORT, union_with_label("section", sections))
    preview_sections(report, _TITLES)
    return report


def district_correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations between the five district measures."""
    districts = count_by_district(spark, source).withColumn(
        "arrest_rate", percentage("arrest_count", "crime_count")
    )
    rank_window = Window.partitionBy("measure").orderBy("value")
    # Ties get the average of their first position (rank) and last position (cumulative count).
    average_rank = (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2
    ranked = (
        districts.unpivot("district", list(MEASURES), "measure", "value")
        .withColumn("rank", average_rank)
        .groupBy("district")
        .agg(
            F.expr(
                "map_from_entries(collect_list((measure, (value, rank)))) AS measured"
            )
        )
    )
    # Add a null placeholder row so every pair is returned even when there are no districts.
    padded = union_by_name([ranked, spark.sql("SELECT NULL AS district")])
    pairs_sql = ", ".join(map(str, combinations(MEASURES, 2)))
    return (
        padded.selectExpr(
            "measured", f"inline(array({pairs_sql})) AS (measure_x, measure_y)"
        )
        .selectExpr("*", "measured[measure_x] AS x", "measured[measure_y] AS y")
        .groupBy("measure_x", "measure_y")
        .agg(
            F.count("measured").alias("district_count"),
            pearson("x.value", "y.value").alias("pearson_r"),
            pearson("x.rank", "y.rank").alias("spearman_r"),
        )
    )


def monthly_violence_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate monthly crime counts with same-month and next-month violence, per district.

    All districts use the same range, from the earliest to the latest month in either table.
    """
    month_index = F.expr("year(occurred_at) * 12 + month(occurred_at)")
    crimes, victims = (
        parse_occurred_at(read_table(spark, source, name)).withColumn(
            "month", month_index
        )
        for name in ("incidents", "violence")
    )
    counts = checkpoint(
        compare_counts(["district", "month"], crimes=crimes, victims=victims)
    )
    coverage = counts.groupBy("district").agg(
        F.expr("max(crimes) > 0 AND max(victims) > 0 AS used")
    )
    month_spine = (
        coverage.filter("used AND district IS NOT NULL")
        .withColumn(
            "months", counts.agg(F.sequence(F.min("month"), F.max("month"))).scalar()
        )
        .select("district", F.explode("months").alias("month"))
    )
    next_victims = F.lead("victims").over(
        Window.partitionBy("district").orderBy("month")
    )
    return (
        month_spine.join(counts, ["district", "month"], "left")
        .fillna(0)
        .withColumn("next_victims", next_victims)
        .groupBy("district")
        .agg(
            F.expr("int(count(*)) AS month_count"),
            pearson("crimes", "victims").alias("same_month_r"),
            pearson("crimes", "next_victims").alias("next_month_r"),
        )
    )

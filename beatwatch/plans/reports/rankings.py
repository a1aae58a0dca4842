"""Rank crime types and districts by volume and arrest rate.

Incidents are not deduplicated, so counts include duplicates and revisions. Strings are compared
exactly, so `007` and `7` are different districts. Each report scans the incident table once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwatch.functions.fields import parse_crime_time
from beatwatch.functions.measures import arrest_rate
from beatwatch.operators.frames import union_with_label, get_top_n
from beatwatch.operators.incidents import crime_totals, roll_up_totals
from beatwatch.schemas import EXPORT_COLUMNS, Table
from beatwatch.sources.console import preview_sections
from beatwatch.sources.stores import Store, Target, open_store
from beatwatch.sources.tables import Source, read_table, require_columns
from beatwatch.workspace import checkpoint

_REPORT_COLUMNS = dict(
    section="string",
    position="int",
    label="string",
    total="bigint",
    arrests="bigint",
    arrest_rate="double",
)
_REPORT_COLUMN_RENAMES = dict(
    primary_type="label",
    district="label",
    total_crimes="total",
    total_arrests="arrests",
)
_TITLES = dict(
    records="All records",
    top_types="Commonest crime types",
    top_type_rates="Crime types with the highest arrest rate",
    district_rates="Arrest rate of each district",
    busiest_districts="Busiest districts",
    top_district_rates="Districts with the highest arrest rate",
)


def incident_overview_report(
    spark: SparkSession, source: Source, target: Target = None, *, min_total: int = 50
) -> DataFrame:
    """Report the record count, top crime types by volume and arrest rate, and district totals.

    Only types with more than `min_total` records are ranked by rate. The input must have all eight
    export columns. The report is printed and stored as `overview_report`.
    """
    incidents_df = require_columns(
        read_table(spark, source, "incidents"), EXPORT_COLUMNS.values()
    )
    grand_total_df, types_df, districts_df = _compute_labelled_totals(incidents_df)
    sections = dict(
        records=grand_total_df.withColumn("position", F.lit(1)),
        top_types=_top_by_measure(types_df, "total", 10),
        top_type_rates=_top_by_measure(
            types_df.filter(F.col("total") > min_total), "arrest_rate", 10
        ),
        district_rates=get_top_n(districts_df, 20, "label"),
        busiest_districts=_top_by_measure(districts_df, "total", 20),
    )
    return _publish_report("overview_report", sections, open_store(spark, target))


def incident_ranking_report(
    spark: SparkSession, source: Source, target: Target = None, *, min_total: int = 100
) -> DataFrame:
    """Rank crime types and districts, each by volume and by arrest rate.

    Only types with more than `min_total` records are ranked by rate. The report is printed and
    stored as `ranking_report`.
    """
    _, types_df, districts_df = _compute_labelled_totals(
        read_table(spark, source, "incidents")
    )
    sections = dict(
        top_types=_top_by_measure(types_df, "total", 10),
        top_type_rates=_top_by_measure(
            types_df.filter(F.col("total") > min_total), "arrest_rate", 10
        ),
        busiest_districts=_top_by_measure(districts_df, "total", 15),
        top_district_rates=_top_by_measure(districts_df, "arrest_rate", 15),
    )
    return _publish_report("ranking_report", sections, open_store(spark, target))


def arrest_rate_by_district(spark: SparkSession, source: Source) -> DataFrame:
    """Return the crime count, arrest count and arrest rate per district."""
    return crime_totals(read_table(spark, source, "incidents"), "district")


def arrest_rate_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the crime count, arrest count and arrest rate per crime type."""
    return crime_totals(read_table(spark, source, "incidents"), "primary_type")


def arrest_rate_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Precompute counts and arrest rates by year, district and type, with all subtotals.

    `rolled_up` is the grouping ID bitmask (year = 4, district = 2, type = 1), which distinguishes
    subtotals from null values. The cube is built from pre-aggregated totals, not raw incidents.
    """
    year = F.year(parse_crime_time()).alias("year")
    base_totals_df = crime_totals(
        read_table(spark, source, "incidents"), year, "district", "primary_type"
    )
    dimensions = ("year", "district", "primary_type")
    measures = ("total_crimes", "total_arrests")
    cube_df = base_totals_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return cube_df.select(
        "rolled_up", *dimensions, *measures, arrest_rate().alias("arrest_rate")
    )


def top_types_per_district(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Rank each district's most frequent crime types and compare district and citywide shares.

    A `concentration` of 2 means the type's share in the district is twice its citywide share.
    """
    grouped = read_table(spark, source, "incidents").groupBy("district", "primary_type")
    counts_df = checkpoint(grouped.agg(F.count("*").alias("crime_count")))

    def sum_counts_by(key: str) -> Column:
        return F.sum("crime_count").over(Window.partitionBy(key))

    city_share = (
        sum_counts_by("primary_type") / counts_df.agg(F.sum("crime_count")).scalar()
    )
    district_share = F.col("crime_count") / sum_counts_by("district")
    rank_window = Window.partitionBy("district").orderBy(
        F.desc("crime_count"), "primary_type"
    )
    return counts_df.select(
        "district",
        F.row_number().over(rank_window).alias("position"),
        "primary_type",
        "crime_count",
        district_share.alias("district_share"),
        (district_share / city_share).alias("concentration"),
    ).filter(F.col("position") <= limit)


def _compute_labelled_totals(incidents_df: DataFrame) -> list[DataFrame]:
    """Return overall, per-type and per-district totals using the report column names."""
    base_totals_df = checkpoint(crime_totals(incidents_df, "primary_type", "district"))
    grouping_sets = ([], ["primary_type"], ["district"])
    return [
        roll_up_totals(base_totals_df, *keys).withColumnsRenamed(_REPORT_COLUMN_RENAMES)
        for keys in grouping_sets
    ]


def _top_by_measure(totals_df: DataFrame, measure: str, limit: int) -> DataFrame:
    return get_top_n(totals_df, limit, F.desc(measure), "label")


def _publish_report(
    name: str, sections: dict[str, DataFrame], store: Store
) -> DataFrame:
    report_df = store.replace(
        Table(name, _REPORT_COLUMNS), union_with_label("section", sections)
    )
    preview_sections(report_df, {section: _TITLES[section] for section in sections})
    return report_df

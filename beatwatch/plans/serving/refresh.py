"""Rebuild the serving tables. Each table is fully overwritten, so runs are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatwatch.operators.comparisons import arrest_comparison
from beatwatch.operators.frames import union_with_label
from beatwatch.operators.incidents import (
    calendar_trends,
    crime_totals,
    arrest_rates_by_type,
)
from beatwatch.operators.seeding import SUMMARY_CELLS
from beatwatch.plans.exports.loading import load_exports
from beatwatch.plans.geography.hotspots import find_hotspots
from beatwatch.schemas import (
    ARREST_RATES,
    CORRELATIONS,
    CRIME_TRENDS,
    HOTSPOTS,
    HOURLY_CRIME_TRENDS,
)
from beatwatch.sources.export_files import read_export_lines
from beatwatch.sources.stores import Target, open_store
from beatwatch.sources.tables import Source, read_table


def populate_serving_tables(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rebuild `crime_trends` and `arrest_rates` from all incidents and return their union."""
    store = open_store(spark, target)
    incidents_df = read_table(spark, source, "incidents")
    refreshed_tables = {
        CRIME_TRENDS.name: store.replace(CRIME_TRENDS, calendar_trends(incidents_df)),
        ARREST_RATES.name: store.replace(
            ARREST_RATES, arrest_rates_by_type(incidents_df)
        ),
    }
    keys = ("table_name", "year", "month", "day_of_week", "crime_type")
    measures = ("crime_count", "total_crimes", "total_arrests", "arrest_rate")
    return union_with_label("table_name", refreshed_tables).select(*keys, *measures)


def hourly_trends_table(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rebuild `crime_trends` at hour-of-day granularity."""
    trends_df = calendar_trends(read_table(spark, source, "incidents"), hourly=True)
    return open_store(spark, target).replace(HOURLY_CRIME_TRENDS, trends_df)


def batch_layer_refresh(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    k: int = 5,
    seed: int = 42,
    summary_cells: int = SUMMARY_CELLS,
) -> DataFrame:
    """Run the full batch pipeline, from raw export files to all serving tables.

    Returns a manifest, read back from the tables, with each table's row count and the number of
    source records it covers. Clustering of the `k` hotspots is initialized on a grid of about
    `summary_cells` cells and fitted on all points.
    """
    store = open_store(spark, target)
    incidents_df = load_exports(read_export_lines(spark, source), store)
    district_totals_df = crime_totals(incidents_df, "district").selectExpr(
        "district", "total_crimes AS crime_count", "total_arrests AS arrest_count"
    )
    outputs = [
        (CRIME_TRENDS, calendar_trends(incidents_df), "crime_count"),
        (ARREST_RATES, arrest_rates_by_type(incidents_df), "total_crimes"),
        (CORRELATIONS, arrest_comparison(district_totals_df), "crime_count"),
        (HOTSPOTS, find_hotspots(incidents_df, k, seed, summary_cells), "crime_count"),
    ]
    manifest = {"incidents": _compute_coverage(incidents_df, "1")}
    for table, df, crime_count_sql in outputs:
        manifest[table.name] = _compute_coverage(
            store.replace(table, df), crime_count_sql
        )
    return union_with_label("table_name", manifest)


def _compute_coverage(df: DataFrame, crime_count_sql: str) -> DataFrame:
    return df.selectExpr(
        "count(*) AS row_count", f"coalesce(sum({crime_count_sql}), 0) AS crime_count"
    )

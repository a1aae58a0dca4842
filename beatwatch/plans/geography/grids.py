"""Grid-based crime density, showing patterns that centroids miss. Records are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.functions.measures import to_wide_decimal, percentage
from beatwatch.operators.components import connected_components
from beatwatch.operators.frames import get_top_n
from beatwatch.operators.incidents import crime_totals, parse_occurred_at
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.places import (
    CELL_COLUMNS,
    CELLS_PER_DEGREE,
    COORDINATE_COLUMNS,
    explode_neighbour_cells,
    filter_valid_locations,
    with_cell,
)
from beatwatch.operators.running import with_row_number
from beatwatch.sources.tables import Source, read_table
from beatwatch.workspace import checkpoint

# Cell ids are row-major. Rows are padded so cells on opposite map edges are never adjacent.
_ROW_LENGTH = 400 * CELLS_PER_DEGREE


def incident_density_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each cell's crime and arrest counts, most common type and neighbourhood total."""
    totals_by_type = crime_totals(
        _read_points_with_cells(spark, source), *CELL_COLUMNS, "primary_type"
    )
    cells = totals_by_type.groupBy(*CELL_COLUMNS).agg(
        F.sum("total_crimes").alias("crime_count"),
        F.sum("total_arrests").alias("arrest_count"),
        F.expr("""min_by(primary_type, (-total_crimes, primary_type))
               FILTER (WHERE primary_type IS NOT NULL) AS top_type"""),
    )
    neighbourhoods = (
        explode_neighbour_cells(cells)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.expr("max(crime_count) FILTER (WHERE is_home) AS crime_count"),
            F.expr("max(arrest_count) FILTER (WHERE is_home) AS arrest_count"),
            F.expr("sum(crime_count) AS neighborhood_count"),
            F.expr("max(top_type) FILTER (WHERE is_home) AS top_type"),
        )
    )
    return neighbourhoods.filter("crime_count IS NOT NULL")


def emerging_hot_cells(
    spark: SparkSession, source: Source, *, limit: int = 100
) -> DataFrame:
    """Return the grid cells with the largest year-over-year crime increase in the latest year."""
    yearly_counts = _count_by_cell_and_year(spark, source)
    yoy_changes = (
        yearly_counts.withColumn(
            "year", yearly_counts.agg(F.max("crime_year")).scalar()
        )
        .groupBy(*CELL_COLUMNS, "year")
        .agg(
            F.expr("sum(if(crime_year = year, count, 0)) AS crime_count"),
            F.expr("sum(if(crime_year = year - 1, count, 0)) AS previous_count"),
        )
        .selectExpr("*", "crime_count - previous_count AS increase")
    )
    return get_top_n(
        yoy_changes.filter("increase > 0"), limit, F.desc("increase"), *CELL_COLUMNS
    )


def hot_cell_hit_rate(
    spark: SparkSession, source: Source, *, top_percents: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compute the share of each year's crime that occurred in the previous year's top cells.

    Each value in `top_percents` selects that percentage of the previous year's non-empty cells,
    rounded up. A `hit_rate` well above it indicates persistent hotspots that are worth patrolling.
    """
    yearly_counts = _count_by_cell_and_year(spark, source).withColumnRenamed(
        "crime_year", "year"
    )
    yearly_totals = yearly_counts.groupBy("year").agg(
        F.count("*").alias("cells"), F.sum("count").alias("crime_count")
    )
    ranked = with_row_number(
        yearly_counts, ["year"], [F.desc("count"), *CELL_COLUMNS], "place"
    )
    top_cells = (
        join_lookup(ranked, yearly_totals, ["year"])
        .withColumn("top_percent", F.explode(F.lit(list(top_percents))))
        .filter("(place - 1) * 100 < cells * top_percent")
        .selectExpr("year + 1 AS year", *CELL_COLUMNS, "top_percent")
    )
    hits = (
        top_cells.join(yearly_counts, ["year", *CELL_COLUMNS], "left")
        .groupBy("year", "top_percent")
        .agg(
            F.expr("count(*) AS cell_count"),
            F.expr("coalesce(sum(count), 0) AS hit_count"),
        )
    )
    hits_with_totals = hits.join(yearly_totals.drop("cells"), "year")
    return hits_with_totals.withColumn(
        "hit_rate", percentage("hit_count", "crime_count")
    )


def contiguous_hot_zones(
    spark: SparkSession, source: Source, *, times_mean: int = 2
) -> DataFrame:
    """Group adjacent hot cells into connected zones, each identified by its first cell.

    A cell is hot when its count is at least `times_mean` times the mean of the non-empty cells.
    Diagonal neighbours count as adjacent.
    """
    coordinate_sums = [F.sum(axis).alias(axis) for axis in COORDINATE_COLUMNS]
    points = _read_points_with_cells(spark, source)
    cells = checkpoint(
        points.groupBy(*CELL_COLUMNS).agg(
            F.count("*").alias("crime_count"), *coordinate_sums
        )
    )
    cell_count, total_crimes = cells.selectExpr(
        "count(*)", "coalesce(sum(crime_count), 0)"
    ).first()
    hot_cells = cells.filter(
        to_wide_decimal("crime_count") * cell_count >= times_mean * total_crimes
    ).selectExpr("*", f"cell_y * {_ROW_LENGTH}L + cell_x AS node")
    # Link each cell to its four higher-id neighbours. A self-loop lets isolated cells form zones.
    offsets = (0, 1, _ROW_LENGTH - 1, _ROW_LENGTH, _ROW_LENGTH + 1)
    neighbours_sql = ", ".join(f"node + {offset}" for offset in offsets)
    edges = hot_cells.selectExpr(
        "node AS source", f"explode(array({neighbours_sql})) AS target"
    )
    zones = connected_components(
        edges.join(hot_cells.selectExpr("node AS target"), "target", "left_semi")
    )
    return (
        hot_cells.join(zones, "node")
        .groupBy("component")
        .agg(
            *(F.expr(f"min_by({column}, node) AS {column}") for column in CELL_COLUMNS),
            F.expr("count(*) AS cell_count"),
            F.expr("sum(crime_count) AS crime_count"),
            *(
                F.expr(f"sum({axis}) / sum(crime_count) AS {axis}")
                for axis in COORDINATE_COLUMNS
            ),
        )
        .drop("component")
    )


def _read_points_with_cells(spark: SparkSession, source: Source) -> DataFrame:
    return with_cell(filter_valid_locations(read_table(spark, source, "incidents")))


def _count_by_cell_and_year(spark: SparkSession, source: Source) -> DataFrame:
    points = parse_occurred_at(_read_points_with_cells(spark, source))
    return checkpoint(
        points.groupBy(*CELL_COLUMNS, F.year("occurred_at").alias("crime_year")).count()
    )

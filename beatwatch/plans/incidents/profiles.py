"""Profile the incident table: data quality, distinct counts and most frequent blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.functions.fields import parse_crime_time, is_non_empty, null_if_empty
from beatwatch.operators.frames import union_with_label, get_top_n
from beatwatch.operators.places import AT_ORIGIN, HAS_COORDINATES, parse_coordinates
from beatwatch.schemas import Table
from beatwatch.sources.stores import Target, open_store
from beatwatch.sources.tables import Source, read_table

# Sketches with 2**14 registers have a standard error below 1% and take about 16 KB each.
SKETCH_BITS = 14
INCIDENT_SKETCHES = Table(
    "incident_sketches",
    dict(
        district="string",
        year="int",
        row_count="bigint",
        cases="binary",
        blocks="binary",
    ),
)


def incident_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count records that downstream jobs would drop or miscount, by export month and district."""
    incidents = parse_coordinates(read_table(spark, source, "incidents"))
    quality_checks = dict(
        with_coordinates=F.expr(HAS_COORDINATES),
        at_origin=F.expr(AT_ORIGIN),
        bad_dates=parse_crime_time().isNull(),
        odd_arrest_flags=F.expr("arrest IS NULL OR arrest NOT IN ('true', 'false')"),
        missing_case_numbers=~is_non_empty("case_number"),
    )
    export_month = F.trunc("exported_at", "month").alias("export_month")
    return incidents.groupBy(export_month, "district").agg(
        F.count("*").alias("total"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ),
        F.expr("count(*) - count(DISTINCT incident_id, exported_at) AS repeated_rows"),
    )


def approx_distinct_cases(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Estimate distinct case and block counts per district and year, per district, and city-wide.

    HyperLogLog sketches are stored per district and year in `incident_sketches`. All totals are
    computed by merging these sketches, so a value present in several groups is counted once.
    """
    incidents = read_table(spark, source, "incidents")
    sketches = incidents.groupBy(
        "district", F.year(parse_crime_time()).alias("year")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(null_if_empty("case_number"), SKETCH_BITS).alias("cases"),
        F.hll_sketch_agg(null_if_empty("block"), SKETCH_BITS).alias("blocks"),
    )
    return merge_sketches(
        open_store(spark, target).replace(INCIDENT_SKETCHES, sketches)
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up `incident_sketches` rows into district-year, district and city-wide estimates."""
    estimates = [
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(cases)) AS distinct_cases"),
        F.expr("hll_sketch_estimate(hll_union_agg(blocks)) AS distinct_blocks"),
    ]
    keys_by_level = dict(
        district_year=["district", "year"], district=["district"], city=[]
    )
    return union_with_label(
        "level",
        {
            level: sketches.groupBy(*keys).agg(*estimates)
            for level, keys in keys_by_level.items()
        },
    )


def approx_frequent_blocks(
    spark: SparkSession, source: Source, *, limit: int = 100
) -> DataFrame:
    """Return the blocks with the most crime records.

    The counts are exact. A sketch accurate enough to rank blocks would need about one counter per
    city block, which is all that a partial aggregation shuffles from each task anyway.
    """
    incidents = read_table(spark, source, "incidents").filter("block <> ''")
    block_counts = incidents.groupBy("block").agg(F.count("*").alias("estimated_count"))
    top_blocks = get_top_n(block_counts, limit, F.desc("estimated_count"), "block")
    return top_blocks.withColumn(
        "total_rows", block_counts.agg(F.sum("estimated_count")).scalar()
    )

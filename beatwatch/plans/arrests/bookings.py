"""Arrest metrics based on booking records rather than the incident arrest flag.

Incidents and bookings are joined on exact case number; null or empty keys never match. Both sides
are aggregated before the join so that duplicate case numbers cannot cause fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwatch.functions.fields import is_arrest, parse_integer
from beatwatch.functions.measures import arrest_rate
from beatwatch.operators.following import with_next_time
from beatwatch.operators.frames import union_by_name
from beatwatch.operators.incidents import current_incidents, parse_occurred_at
from beatwatch.operators.quantiles import exact_percentiles
from beatwatch.schemas import ARREST_RATES_BY_RACE
from beatwatch.sources.stores import Target, open_store
from beatwatch.sources.tables import Source, read_table
from beatwatch.workspace import checkpoint


def arrest_rates_by_race(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rebuild `arrest_rates` by crime type, district and the race recorded at booking.

    The rate is the share of all records of a type and district that have a booking of that race.
    """
    group_cols = ("crime_type", "district_text")
    incidents = read_table(spark, source, "incidents").selectExpr(
        "case_number", "primary_type AS crime_type", "district AS district_text"
    )
    case_races = _read_bookings(spark, source).select("case_number", "race").distinct()
    booked = (
        incidents.groupBy("case_number", *group_cols)
        .count()
        .join(case_races, "case_number")
    )
    arrest_counts = booked.groupBy(*group_cols, "race").agg(
        F.sum("count").alias("total_arrests")
    )
    crime_counts = incidents.groupBy(*group_cols).agg(
        F.count("*").alias("total_crimes")
    )
    total_crimes = F.max("total_crimes").over(Window.partitionBy(*group_cols))
    totals = union_by_name([arrest_counts, crime_counts]).withColumn(
        "total_crimes", total_crimes
    )
    rates = checkpoint(totals.filter("total_arrests IS NOT NULL")).select(
        *group_cols,
        "race",
        parse_integer("district_text").alias("district"),
        "total_crimes",
        "total_arrests",
        arrest_rate()
        .cast(ARREST_RATES_BY_RACE.columns["arrest_rate"])
        .alias("arrest_rate"),
    )
    open_store(spark, target).replace(ARREST_RATES_BY_RACE, rates)
    return rates


def arrest_flag_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the arrest flag used in reported rates against booking records, per district."""
    incidents = read_table(spark, source, "incidents")
    latest = current_incidents(
        incidents, "case_number", "district", is_arrest().alias("flagged")
    )
    case_counts = latest.groupBy("case_number", "district", "flagged").count()
    booked = (
        _read_bookings(spark, source)
        .selectExpr("case_number", "true AS booked")
        .distinct()
    )
    conditions = dict(
        incident_count="true",
        flagged_and_booked="flagged AND booked",
        flagged_only="flagged AND booked IS NULL",
        booked_only="NOT flagged AND booked",
        neither="NOT flagged AND booked IS NULL",
    )
    aggs = (
        F.expr(f"sum(if({cond}, count, 0)) AS {name}")
        for name, cond in conditions.items()
    )
    return (
        case_counts.join(booked, "case_number", "left").groupBy("district").agg(*aggs)
    )


def time_to_arrest(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the number of booked incidents and the time to first booking per crime type.

    Bookings that predate the crime are ignored. The median and the 90th percentile are exact.
    """
    incidents = read_table(spark, source, "incidents")
    crimes = parse_occurred_at(
        current_incidents(incidents, "case_number", "primary_type", "date_text")
    )
    bookings = parse_occurred_at(_read_bookings(spark, source))
    matched = with_next_time(
        crimes.drop("incident_id"), bookings, "case_number", "occurred_at"
    )
    delays = matched.selectExpr(
        "primary_type", "unix_seconds(next_time) - unix_seconds(occurred_at) AS seconds"
    )
    summary = exact_percentiles(
        delays, "primary_type", "seconds", median_seconds=50, p90_seconds=90
    )
    return summary.withColumnsRenamed(
        dict(row_count="incident_count", value_count="booked_count")
    )


def _read_bookings(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "arrests").filter("case_number <> ''")

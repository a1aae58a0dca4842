"""Health checks for the event feed. A detector that receives no events raises no alerts."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwatch.operators.events import get_valid_events
from beatwatch.operators.incidents import parse_occurred_at
from beatwatch.operators.running import with_running_aggregates
from beatwatch.operators.sessions import sessionize
from beatwatch.sources.tables import Source, read_table
from beatwatch.workspace import checkpoint

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_report_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate per-district percentiles of the delay from crime to topic arrival, in seconds."""
    events = parse_occurred_at(
        get_valid_events(read_table(spark, source, "crime_events"), "date"), "date"
    )
    delay = F.expr(_seconds_between("occurred_at", "arrived_at"))
    quantiles = dict(p50_seconds=0.5, p90_seconds=0.9, p99_seconds=0.99)
    summary = events.groupBy("district").agg(
        F.count("*").alias("message_count"),
        F.percentile_approx(delay, list(quantiles.values()), QUANTILE_ACCURACY).alias(
            "delays"
        ),
    )
    quantile_exprs = (
        f"delays[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return summary.selectExpr("district", "message_count", *quantile_exprs)


def partition_lateness_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report consumer lag and out-of-order messages per topic partition and hour.

    Lag is the time from a message's arrival to its fetch. Lateness is how far its arrival time is
    behind the maximum arrival time of messages fetched strictly earlier, across all partitions.
    """
    messages = read_table(spark, source, "feed_messages")
    timestamps = messages.selectExpr(
        "partition_id", "arrived_at", "fetched_at", "arrived_at AS newest"
    )
    # Order by arrival within each fetch so messages fetched together cannot make each other late.
    with_max = with_running_aggregates(
        timestamps, [], ["fetched_at", "arrived_at"], newest=F.max
    )
    lateness = F.expr(_seconds_between("arrived_at", "newest"))
    return with_max.groupBy(
        "partition_id", F.date_trunc("hour", "arrived_at").alias("hour_start")
    ).agg(
        F.count("*").alias("message_count"),
        F.count_if(lateness > 0).alias("late_count"),
        F.count_if(lateness >= 60).alias("late_60s_count"),
        F.count_if(lateness >= 300).alias("late_300s_count"),
        F.max(F.expr(_seconds_between("arrived_at", "fetched_at"))).alias(
            "max_lag_seconds"
        ),
        F.max(lateness).alias("max_lateness_seconds"),
    )


def event_feed_gaps(
    spark: SparkSession,
    source: Source,
    *,
    messages: str = "feed_messages",
    min_seconds: float = 300,
    min_expected: float = 20,
) -> DataFrame:
    """Detect outages in each district's feed: gaps that are unusually long for the time of day.

    A gap in the `messages` table runs from one valid message to the next or, if `is_open`, to the
    topic's last arrival. It is reported if it exceeds `min_seconds` and the baseline predicts at
    least `min_expected` messages during it.

    The baseline is the citywide median count for each hour of day, scaled by the district's median
    share of that count and the fraction of hours in which the district is active. All three
    factors are robust to bursts.
    """
    topic = read_table(spark, source, messages)
    events = checkpoint(get_valid_events(topic).select("district", "arrived_at"))
    hourly_counts = events.groupBy(
        "district", F.date_trunc("hour", "arrived_at").alias("hour")
    ).count()
    city_counts = hourly_counts.groupBy("hour").agg(F.sum("count").alias("count"))
    medians = dict(city_counts.groupBy(F.hour("hour")).agg(F.median("count")).collect())
    baseline = [medians.get(hour, 0.0) for hour in range(24)]
    share = F.median(F.col("count") / F.lit(baseline)[F.hour("hour")])
    active_ratio = F.expr(
        f"count(*) / ({_seconds_between('min(hour)', 'max(hour)')} / 3600 + 1)"
    )
    shares = hourly_counts.groupBy("district").agg(
        (share * active_ratio).alias("share")
    )

    next_start = F.lead("started_at").over(
        Window.partitionBy("district").orderBy("started_at")
    )
    sessions = sessionize(events, ["district"], "arrived_at", min_seconds).withColumn(
        "resumed", next_start
    )
    gaps = sessions.join(shares, "district").withColumn(
        "silent_until", F.coalesce("resumed", topic.agg(F.max("arrived_at")).scalar())
    )
    expected = F.col("share") * _expected_messages_between(
        "ended_at", "silent_until", baseline
    )
    return gaps.select(
        "district",
        F.col("ended_at").alias("silent_from"),
        "silent_until",
        expected.alias("expected_count"),
        F.isnull("resumed").alias("is_open"),
    ).filter(
        (F.expr(_seconds_between("silent_from", "silent_until")) > min_seconds)
        & (F.col("expected_count") >= min_expected)
    )


def _expected_messages_between(start: str, end: str, baseline: list[float]) -> Column:
    """Estimate the message count between two timestamps from an hour-of-day baseline."""

    def count_since_midnight(ts_col: str) -> Column:
        hour_fraction = (
            F.expr(_seconds_between(f"date_trunc('hour', {ts_col})", ts_col)) / 3600
        )
        cumulative_counts = F.lit(list(accumulate(baseline, initial=0.0)))
        return (
            cumulative_counts[F.hour(ts_col)]
            + hour_fraction * F.lit(baseline)[F.hour(ts_col)]
        )

    return (
        F.date_diff(end, start) * sum(baseline)
        + count_since_midnight(end)
        - count_since_midnight(start)
    )


def _seconds_between(start: str, end: str) -> str:
    return f"((unix_micros({end}) - unix_micros({start})) / 1e6)"

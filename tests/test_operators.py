"""Tests for skew-handling operators: correctness against brute force and partition balance."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from beatwatch.operators import running, sessions
from beatwatch.operators.frames import split_by_time
from beatwatch.operators.joins import join_lookup, salted_join
from beatwatch.session import session_settings
from beatwatch.sources.tables import create_small_df
from tests.builders import timestamp_at
from tests.checking import assert_rows

UNCOALESCED = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_events_df(spark, events):
    rows = [
        (timestamp_at(second), event_id, district)
        for second, event_id, district in events
    ]
    return create_small_df(spark, rows, "time timestamp, id bigint, district string")


def single_district_events(seconds):
    return [(second, event_id, "007") for event_id, second in enumerate(seconds)]


def random_events(seed, count=600, span=900):
    rng = random.Random(seed)
    districts = rng.choices(["007", "7", "014", None], weights=[6, 1, 2, 1], k=count)
    return [(rng.randrange(span * 2) / 2, *event) for event in enumerate(districts)]


def largest_partition_share(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(("size", "settings"), [(80_000, UNCOALESCED), (4_000_000, {})])
def test_row_numbering_spreads_duplicate_rows_across_partitions(spark, size, settings):
    duplicates_df = spark.range(size, numPartitions=8).selectExpr(
        "'007' AS district", "0 AS time"
    )
    with session_settings(spark, settings):
        numbered_df = running.with_row_number(
            duplicates_df, ["district"], ["time"], "place"
        ).filter("place > 0")
        assert largest_partition_share(numbered_df) < 0.3
    summary_df = numbered_df.selectExpr(
        "min(place)", "max(place)", "count(DISTINCT place)"
    )
    assert_rows(summary_df, [(1, size, size)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_key = "nullif(least(id % 40, 25), 3) AS key"
    left_df = spark.range(300, numPartitions=5).selectExpr("id", skewed_key)
    right_df = spark.range(60).selectExpr("nullif(id % 30, 5) AS key", "id AS partner")
    assert_rows(
        salted_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how).collect(),
    )


def test_non_broadcast_lookup_join_spreads_skewed_key_across_partitions(spark):
    df = spark.range(80_000, numPartitions=16).selectExpr(
        "if(id % 3 > 0, 0, id) AS key"
    )
    lookup_df = spark.range(80_000).selectExpr("id AS key", "id AS value")
    with session_settings(spark, UNCOALESCED | NO_BROADCAST):
        joined_df = join_lookup(df, lookup_df, ["key"])
        assert (
            "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
        )
        assert largest_partition_share(joined_df) < 0.3


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark):
    df = spark.range(10).selectExpr("id AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10KB"}):
        lookups = (df.withColumn("text", F.lit("x" * size)) for size in (10, 10_000))
        joins = [join_lookup(df, lookup_df, ["key"]) for lookup_df in lookups]
    has_broadcast_hint = [
        "broadcast" in join._jdf.queryExecution().analyzed().toString()
        for join in joins
    ]
    assert has_broadcast_hint == [True, False]


@pytest.mark.parametrize("gaps_per_block", [2, 5, 10_000])
def test_sessions_merge_across_block_boundaries(spark, monkeypatch, gaps_per_block):
    monkeypatch.setattr(sessions, "GAPS_PER_BLOCK", gaps_per_block)
    events = random_events(4)
    sessions_by_key = defaultdict(list)
    for second, _, district in sorted(events):
        if (
            not sessions_by_key[district]
            or second - sessions_by_key[district][-1][-1] > 6
        ):
            sessions_by_key[district].append([])
        sessions_by_key[district][-1].append(second)
    expected = [
        (key, timestamp_at(times[0]), timestamp_at(times[-1]), len(times))
        for key in sessions_by_key
        for times in sessions_by_key[key]
    ]
    events_df = make_events_df(spark, events).withColumn("size", F.lit(1))
    assert_rows(
        sessions.sessionize(events_df, ["district"], "time", 6, size=F.sum), expected
    )


@pytest.mark.parametrize("parts", [1, 4, 12])
def test_time_splits_are_ordered_disjoint_and_preserve_row_count(spark, parts):
    events_df = make_events_df(spark, random_events(6, count=100, span=4))
    splits = [
        [row.time for row in split_df.collect()]
        for split_df in split_by_time(events_df, "time", parts)
    ]
    non_empty_splits = [times for times in splits if times]
    assert len(splits) <= parts and sum(map(len, splits)) == 100
    assert all(
        max(earlier) < min(later) for earlier, later in pairwise(non_empty_splits)
    )

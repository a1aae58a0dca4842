"""Tests for incremental loads, sampling and approximate counts on the incident table."""

import csv
import math
import random

import pytest

from beatwatch.plans.incidents.profiles import approx_distinct_cases, merge_sketches
from beatwatch.plans.incidents.samples import (
    sample_first_incidents,
    stratified_incident_sample,
)
from beatwatch.plans.incidents.upkeep import (
    incremental_trends_merge,
    upsert_current_incidents,
)
from beatwatch.sources.merged_table import MergedTable
from beatwatch.sources.stores import FolderStore
from beatwatch.sources.tables import read_table
from tests.builders import timestamp_at, incident, write_tables
from tests.checking import (
    assert_matches_sql_definition,
    assert_rows,
    executed_plans,
    query,
    stopped_at,
)

DAY = 86_400


def test_upsert_is_order_independent_and_idempotent(spark, source_of, target):
    original = incident(1, block="OLD", exported_at=timestamp_at(0))
    revised = incident(1, block=None, exported_at=timestamp_at(90 * DAY))
    same_case = incident(
        2, case_number="C1", block="OTHER", exported_at=timestamp_at(40 * DAY)
    )
    for export in ([revised, revised], [same_case], [original], [original]):
        current = upsert_current_incidents(
            spark, source_of(incidents=export), target, loads=1
        )
    expected = [
        (1, None, timestamp_at(90 * DAY), timestamp_at(0)),
        (2, "OTHER", timestamp_at(40 * DAY), timestamp_at(40 * DAY)),
    ]
    columns = ("incident_id", "block", "exported_at", "first_exported_at")
    assert_rows(current.select(*columns), expected)


def test_revision_retracts_incident_from_previous_group(spark, source_of, target):
    source = source_of(
        incidents=[incident(1, arrest="true"), incident(2, date_text="UNKNOWN")]
    )
    before = incremental_trends_merge(spark, source, target, loads=1)
    assert_rows(before, [(2025, 1, "Wednesday", 1, 1), (None, None, None, 1, 0)])
    write_tables(
        source, incidents=[incident(1, second=DAY, exported_at=timestamp_at(DAY))]
    )
    after = incremental_trends_merge(spark, source, target, loads=1)
    assert_rows(after, [(2025, 1, "Thursday", 1, 0), (None, None, None, 1, 0)])
    assert spark.read.parquet(f"{target}/applied_exports").count() == 2


@pytest.mark.parametrize(
    ("owner", "method", "call"),
    [(MergedTable, "merge", 2), (FolderStore, "replace", 2)],
)
def test_interrupted_load_is_applied_exactly_once_when_rebatched(
    spark, town, target, owner, method, call
):
    with stopped_at(owner, method, call, after=True):
        incremental_trends_merge(spark, town, target, loads=3)
    trends = incremental_trends_merge(spark, town, target, loads=4)
    assert_matches_sql_definition(trends, "incremental_trends_merge", town)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upsert_current_incidents, "current_incidents"),
        (incremental_trends_merge, "counted_incidents"),
    ],
)
def test_small_load_rewrites_one_partition_and_rerun_is_noop(
    spark, source_of, target, job, table
):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in target.rglob("*.parquet")}

    history = [
        incident(n, exported_at=timestamp_at(n // 100 * 31 * DAY)) for n in range(1000)
    ]
    source = source_of(incidents=history)
    job(spark, source, target, loads=1)
    before = get_file_mtimes()
    job(spark, source, target)
    assert get_file_mtimes() == before

    write_tables(
        source,
        incidents=[incident(250, arrest="true", exported_at=timestamp_at(400 * DAY))],
    )
    with executed_plans(spark) as metrics:
        job(spark, source, target, loads=1)
    assert 100 <= metrics.rows_read(table) <= 300
    removed_files = [
        path for path in before.keys() - get_file_mtimes().keys() if table in path.parts
    ]
    assert {path.parent.name for path in removed_files} == {"period=202503"}


def test_first_rows_sample_is_ordered_and_round_trips_through_csv(spark, city, target):
    sample_first_incidents(spark, city, target, size=5)
    sample = sample_first_incidents(spark, city, target, size=1000)
    columns = ", ".join(sample.columns[1:])
    expected = query(
        city, f"SELECT {columns} FROM incidents ORDER BY 1, 2 LIMIT 1000"
    ).fetchall()
    assert_rows(
        sample, [(position, *row) for position, row in enumerate(expected, start=1)]
    )

    output_dir = target / "incident_sample.csv"
    parts = [
        part.read_text(encoding="utf-8") for part in sorted(output_dir.glob("part-*"))
    ]
    written_ids = [
        int(row["ID"]) for part in parts for row in csv.DictReader(part.splitlines())
    ]
    assert written_ids == [row[0] for row in expected]
    expected_with_nulls = [
        [None if value == "" else value for value in row] for row in expected
    ]
    assert_rows(
        read_table(spark, {"incidents": output_dir}, "incidents"), expected_with_nulls
    )


def test_stratified_sample_draws_unbiased_ten_percent_per_district(spark, place):
    sample = (
        stratified_incident_sample(spark, place).toPandas().fillna({"district": "none"})
    )
    population = (
        query(place, "SELECT * FROM current_incidents")
        .df()
        .fillna({"district": "none"})
    )
    for district, stratum in population.groupby("district"):
        stratum_sample = sample[sample.district == district].sort_values("incident_id")
        assert list(stratum_sample.position) == list(
            range(1, math.ceil(len(stratum) / 10) + 1)
        )
        assert (
            stratum_sample.incident_id.is_unique
            and stratum_sample.incident_id.isin(stratum.incident_id).all()
        )
        assert stratum_sample.weight.sum() == pytest.approx(len(stratum))

    median = population.incident_id.median()
    for predicate in (
        lambda df: df.arrest == "true",
        lambda df: df.incident_id < median,
    ):
        estimate = sample.weight[predicate(sample)].sum() / len(population)
        assert estimate == pytest.approx(
            predicate(population).mean(), abs=2 / math.sqrt(len(sample))
        )


def test_approx_distinct_counts_are_within_tolerance_and_match_merged_sketches(
    spark, place, target
):
    estimates = approx_distinct_cases(spark, place, target).collect()
    exact_counts = query(
        place,
        """SELECT ['district_year', 'district', '', 'city'][grouping(district, year) + 1],
                  district, year, count(*),
                  count(DISTINCT nullif(case_number, '')), count(DISTINCT nullif(block, ''))
           FROM (SELECT *, year(occurred_at) AS year FROM typed_incidents)
           GROUP BY ROLLUP (district, year)""",
    ).fetchall()
    expected = {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2) for row in exact_counts
    }
    assert {row[:4]: row[4:] for row in estimates} == expected
    assert_rows(
        merge_sketches(spark.read.parquet(f"{target}/incident_sketches")), estimates
    )

"""Tests for reports, comparisons and serving tables: boundary cases, inputs and stored output."""

from decimal import Decimal

import pandas as pd
import pytest

from beatwatch.catalog import JOBS
from beatwatch.plans.arrests.bookings import arrest_rates_by_race, time_to_arrest
from beatwatch.plans.districts.comparisons import (
    district_comparison_job,
    district_profile,
)
from beatwatch.plans.districts.correlations import district_correlation_report
from beatwatch.plans.events.feed_health import approx_report_delay
from beatwatch.plans.reports.rankings import (
    incident_overview_report,
    incident_ranking_report,
)
from beatwatch.plans.reports.trends import daily_district_anomalies
from beatwatch.plans.serving.dashboard import dashboard_refresh
from beatwatch.plans.serving.refresh import populate_serving_tables
from beatwatch.sources.stores import SchemaMismatchError
from tests.builders import (
    timestamp_at,
    date_text,
    incident,
    read_rows,
    stored_alert,
    write_tables,
)
from tests.checking import (
    assert_matches_sql_definition,
    assert_rows,
    executed_plans,
    query,
)

DAY = 86_400


@pytest.fixture(scope="module")
def town_as_csv(town, tmp_path_factory):
    """Write the town tables as CSV files with the header styles used by the source systems."""
    csv_dir = tmp_path_factory.mktemp("csv")
    for name, format_header in dict(
        incidents=str.title, violence=str.upper, offenders=str.upper
    ).items():
        df = pd.DataFrame(read_rows(town, name)).rename(columns={"date_text": "date"})
        df.columns = [format_header(column.replace("_", " ")) for column in df.columns]
        df.iloc[:, ::-1].to_csv(csv_dir / f"{name}.csv", index=False)
    return csv_dir


@pytest.mark.parametrize(
    "name",
    [
        "incident_overview_report",
        "incident_ranking_report",
        "populate_serving_tables",
        "district_comparison_job",
        "district_correlation_report",
    ],
)
def test_csv_inputs_give_the_same_result(spark, town, town_as_csv, name):
    assert_matches_sql_definition(JOBS[name](spark, town_as_csv), name, town)


def test_overview_error_lists_missing_required_columns(spark, tmp_path):
    header = "Case Number,Date,Primary Type,District,Arrest,Latitude"
    (tmp_path / "incidents.csv").write_text(header)
    with pytest.raises(ValueError, match="block, longitude"):
        incident_overview_report(spark, tmp_path)


def test_rankings_require_count_above_minimum_and_break_ties_by_label(
    spark, source_of, capsys
):
    crime_types = ["a"] * 101 + ["B"] * 101 + [None] * 101 + ["rare"] * 100
    rows = [
        incident(n, primary_type=crime_type) for n, crime_type in enumerate(crime_types)
    ]
    report = incident_ranking_report(spark, source_of(incidents=rows))
    by_rate = report.where("section = 'top_type_rates'").select("position", "label")
    assert_rows(by_rate, [(1, None), (2, "B"), (3, "a")])
    assert "Busiest districts" in capsys.readouterr().out


def test_comparisons_join_on_string_keys_and_profile_on_numeric_keys(
    spark, source_of, target
):
    districts = [("007", "true"), ("007", "false"), ("040", "false"), (None, "true")]
    source = source_of(
        incidents=[
            incident(i, district=d, arrest=flag)
            for i, (d, flag) in enumerate(districts)
        ],
        violence=[dict(victim_id=1, district="7"), dict(victim_id=2, district="040")],
        offenders=[dict(offender_id=1, district=None)],
        stations=[
            dict(district=code, station_name=code) for code in ("7", "007", "9", "HQ")
        ],
        stored_alerts=[],
    )
    comparison = district_comparison_job(spark, source, target)
    assert_rows(
        comparison, [("arrests", "007", 2, 1, 50.0), ("violence", "040", 1, 1, 0.0)]
    )
    assert_rows(spark.read.parquet(f"{target}/correlations"), [("007", 2, 1, 50.0)])
    expected = [
        (7, "007", 2, 1, 1, 0, 0, None),
        (9, "9", 0, 0, 0, 0, 0, None),
        (40, None, 1, 0, 1, 0, 0, None),
        (None, None, 1, 1, 0, 1, 0, 1.0),
    ]
    assert_rows(district_profile(spark, source), expected)


def test_violence_without_district_column_falls_back_to_crime_counts(
    spark, source_of, tmp_path, caplog
):
    (tmp_path / "violence.csv").write_text("CASE_NUMBER\nC1\n")
    incidents = source_of(incidents=[incident(1), incident(2, district=None)])
    source = {"violence": tmp_path / "violence.csv", "*": incidents}
    report = district_correlation_report(spark, source)
    ranked = report.where("section = 'violence'").select(
        "position", "district", "violence_count"
    )
    assert_rows(ranked, [(1, None, None), (2, "007", None)])
    assert "violence has no district column" in caplog.text


def test_serving_tables_are_overwritten_not_appended(spark, town, source_of, target):
    populate_serving_tables(spark, town, target)
    populate_serving_tables(
        spark, source_of(incidents=[incident(1, arrest="true")]), target
    )
    assert_rows(
        spark.read.parquet(f"{target}/crime_trends"), [(2025, 1, "Wednesday", 1)]
    )
    assert_rows(
        spark.read.parquet(f"{target}/arrest_rates"),
        [("THEFT", 1, 1, Decimal("100.00"))],
    )


def test_z_score_of_exactly_three_is_not_an_anomaly(spark, source_of):
    series = {
        "on": [1, 3] * 14 + [5],
        "over": [1, 3] * 14 + [6],
        "flat": [0] * 28 + [5],
    }
    series["early"] = [0] * 27 + [9]
    rows = [
        incident(0, second=day * DAY, district=district)
        for district, counts in series.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    day = timestamp_at(28 * DAY).date()
    expected = [("over", day, 6, 2.0, 1.0, 4.0), ("flat", day, 5, 0.0, 0.0, None)]
    assert_rows(daily_district_anomalies(spark, source_of(incidents=rows)), expected)


def test_bookings_join_on_case_number_at_or_after_incident_time(spark, source_of):
    bookings = [
        ("C1", 40, "A"),
        ("C1", 100, "A"),
        ("C1", 900, None),
        ("C2", 50, "A"),
        ("", 200, "B"),
    ]
    source = source_of(
        incidents=[
            incident(1, 100),
            incident(2, 100),
            incident(3, 100, case_number=""),
        ],
        arrests=[
            dict(
                arrest_id=arrest_id,
                case_number=case,
                date_text=date_text(second),
                race=race,
            )
            for arrest_id, (case, second, race) in enumerate(bookings)
        ],
    )
    assert_rows(time_to_arrest(spark, source), [("THEFT", 3, 1, 0, 0)])
    rates = arrest_rates_by_race(spark, source).select(
        "race", "total_crimes", "total_arrests"
    )
    assert_rows(rates, [("A", 3, 2), (None, 3, 1)])


def test_dashboard_reloads_sources_and_tolerates_corrupt_log(
    spark, source_of, tmp_path
):
    source_dir = source_of(incidents=[incident(1)], stored_alerts=[stored_alert(1, 0)])
    # Deliberately write an invalid Parquet file.
    (tmp_path / "log.parquet").write_text("made-up garbage")
    source = {"alert_logs": tmp_path / "log.parquet", "*": source_dir}

    def refresh_panel_totals():
        panels = (
            dashboard_refresh(spark, source, tmp_path).groupBy("panel").sum("amount")
        )
        return dict(
            panels.where(
                "panel IN ('total_alerts', 'logged_alerts', 'by_hour')"
            ).collect()
        )

    assert refresh_panel_totals() == dict(total_alerts=1, logged_alerts=0, by_hour=1)
    write_tables(
        source_dir, stored_alerts=[stored_alert(n, n * 600) for n in range(2, 121)]
    )
    assert refresh_panel_totals() == dict(
        total_alerts=120, logged_alerts=0, by_hour=100
    )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, place):
    delays = query(
        place,
        """SELECT district, list_sort(list((epoch_us(arrived_at) - epoch_us(occurred_at)) / 1e6))
           FROM valid_events WHERE occurred_at IS NOT NULL GROUP BY district""",
    ).fetchall()
    estimates = {
        row.district: row[1:] for row in approx_report_delay(spark, place).collect()
    }
    assert len(estimates) == len(delays)
    for district, values in delays:
        count, *quantiles = estimates[district]
        assert count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_dashboard_raises_schema_mismatch_for_arrest_rates_by_race(spark, town, target):
    arrest_rates_by_race(spark, town, target)
    with pytest.raises(SchemaMismatchError, match="arrest_rates lacks total_crimes"):
        dashboard_refresh(spark, town, target)


@pytest.mark.parametrize(
    "name",
    [
        "district_comparison_job",
        "correlation_table",
        "district_correlation_matrix",
        "district_profile",
    ],
)
def test_comparisons_scan_incidents_once(spark, town, name):
    with executed_plans(spark) as metrics:
        JOBS[name](spark, town).collect()
    assert 0 < metrics.rows_read("incidents") <= len(read_rows(town, "incidents"))


def test_side_input_supports_different_join_key_name(spark, source_of, tmp_path):
    (tmp_path / "calls.csv").write_text("Street Block\nELM\nELM\nOAK\n")
    incidents = source_of(incidents=[incident(1, block="ELM")])
    source = {"calls": tmp_path / "calls.csv", "*": incidents}
    comparison = JOBS["side_key_comparison"](
        spark, source, sides=["calls:street_block:block"]
    )
    assert_rows(
        comparison, [("calls", "007", 2, 1, 0.5), ("calls", None, 1, None, None)]
    )

"""Test jobs on small synthetic inputs against manually derived results and column types."""

from datetime import date

import pytest

from beatwatch.catalog import JOBS
from tests.builders import (
    timestamp_at,
    date_text,
    incident,
    message,
    messages_at,
    raw_message,
    stored_alert,
)
from tests.checking import assert_rows

HOUR, DAY = 3600, 86_400
FEBRUARY, MARCH = 31 * DAY, 59 * DAY
# Centre coordinates of grid cells (0, 0), (-1, 0) and (5, 5).
HERE = (0.001, 0.001)
NEXT_DOOR = (-0.001, 0.001)
AFAR = (0.011, 0.011)


@pytest.fixture
def check(spark, source_of):
    """Return a helper that runs a job on input tables and asserts its column types and rows."""

    def assert_job_output(job_name, expected_types, expected, **tables):
        result_df = JOBS[job_name](spark, source_of(**tables))
        assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
        assert_rows(result_df, expected)

    return assert_job_output


def make_district_rows(*districts, **values):
    return [dict(values, district=district) for district in districts]


def test_hourly_trends_distinguish_midnight_from_noon(check):
    seconds = [300, 300, 12 * HOUR + 300, -1]
    rows = [
        *(incident(1, second) for second in seconds),
        incident(2, date_text="02/30/2025"),
    ]
    expected = [
        (2025, 1, "Wednesday", 0, 2),
        (2025, 1, "Wednesday", 12, 1),
        (2024, 12, "Tuesday", 23, 1),
        (None, None, None, None, 1),
    ]
    check("hourly_trends_table", "int int string int bigint", expected, incidents=rows)


def test_correlations_group_by_raw_district_string(check):
    expected = [
        ("crime_vs_arrests", "007", 7, 50.0, '{"crime_count":2,"other_count":1}'),
        ("crime_vs_violence", "7", 7, 3.0, '{"crime_count":1,"other_count":3}'),
        ("crime_per_offender", "007", 7, 0.5, '{"crime_count":2,"other_count":4}'),
    ]
    tables = dict(
        incidents=[
            incident(1, arrest="true"),
            *make_district_rows("007", "7", None, arrest="True"),
        ],
        violence=make_district_rows("7", "7", "7", None),
        offenders=make_district_rows(*["007"] * 4, "008"),
    )
    check("correlation_table", "string string int double string", expected, **tables)


def test_row_can_fail_multiple_quality_checks(check):
    invalid_row = incident(
        2, place=("NaN", 1), date_text=None, arrest="Y", case_number=""
    )
    rows = [
        incident(1, place=(" 0 ", 0)),
        invalid_row,
        invalid_row,
        incident(2, exported_at=timestamp_at(-1)),
    ]
    expected = [
        (date(2025, 1, 1), "007", 3, 1, 1, 2, 2, 2, 1),
        (date(2024, 12, 1), "007", 1, 1, 0, 0, 0, 0, 0),
    ]
    check(
        "incident_quality_profile",
        "date string" + " bigint" * 7,
        expected,
        incidents=rows,
    )


def test_arrest_audit_uses_latest_version_and_never_matches_empty_case_numbers(check):
    incidents = [incident(1), incident(1, arrest="true", exported_at=timestamp_at(1))]
    incidents += [
        incident(2, arrest="true", case_number=""),
        incident(3, case_number="C1"),
    ]
    incidents += [incident(4, case_number=None), incident(5, case_number="c1")]
    arrests = [
        dict(case_number=case_number) for case_number in ("C1", "C1", "", None, "C9")
    ]
    tables = dict(incidents=incidents, arrests=arrests)
    check(
        "arrest_flag_audit",
        "string" + " bigint" * 5,
        [("007", 5, 1, 1, 1, 2)],
        **tables,
    )


def test_tied_values_share_rank_and_constant_metrics_have_null_correlation(check):
    tables = dict(
        incidents=make_district_rows(*"abbccc", None, arrest="true"),
        violence=make_district_rows(*"abcccc"),
        offenders=make_district_rows(*"aaaab"),
    )
    metric_pairs = [
        ("arrest_count", "arrest_rate", None, None),
        ("arrest_count", "crime_count", 1.0, 1.0),
        ("arrest_count", "offender_count", -0.9608, -1.0),
        ("arrest_count", "violence_count", 0.866, 0.866),
        ("arrest_rate", "crime_count", None, None),
        ("arrest_rate", "offender_count", None, None),
        ("arrest_rate", "violence_count", None, None),
        ("crime_count", "offender_count", -0.9608, -1.0),
        ("crime_count", "violence_count", 0.866, 0.866),
        ("offender_count", "violence_count", -0.6934, -0.866),
    ]
    expected = [(x, y, 3, *correlations) for x, y, *correlations in metric_pairs]
    check(
        "district_correlation_matrix",
        "string string bigint double double",
        expected,
        **tables,
    )


def test_lagged_correlation_pairs_crime_with_next_month_violence(check):
    tables = dict(
        incidents=[incident(1), incident(2), incident(3, MARCH, district="008")],
        violence=make_district_rows("007", date_text=date_text(FEBRUARY)),
    )
    expected = [("007", 3, -0.5, 1.0)]
    check(
        "monthly_violence_correlation", "string int double double", expected, **tables
    )


def test_cube_distinguishes_subtotals_from_null_values(check):
    rows = [incident(1, arrest="true"), incident(2), incident(3, district=None)]
    district_groups = [
        (0, "007", 2, 1, 50.0),
        (0, None, 1, 0, 0.0),
        (2, None, 3, 1, 33.33),
    ]
    year_type_groups = [
        (0, 2025, "THEFT"),
        (1, 2025, None),
        (4, None, "THEFT"),
        (5, None, None),
    ]
    expected = [
        (district_bit + year_type_bits, year, district, crime_type, *totals)
        for district_bit, district, *totals in district_groups
        for year_type_bits, year, crime_type in year_type_groups
    ]
    expected_types = "int int string string bigint bigint double"
    check("arrest_rate_cube", expected_types, expected, incidents=rows)


def test_types_outside_top_ten_are_dropped_but_count_towards_shares(check):
    rows = [
        incident(1, primary_type=crime_type) for crime_type in [*"JJIHGFEDCBA", None]
    ]
    rows += make_district_rows(*[None] * 4, primary_type="J")
    expected = [("007", 1, "J", 2, 1 / 6, 4 / 9), (None, 1, "J", 4, 1.0, 8 / 3)]
    tied_types = enumerate([None, *"ABCDEFGH"], start=2)
    expected += [
        ("007", rank, crime_type, 1, 1 / 12, 4 / 3) for rank, crime_type in tied_types
    ]
    expected_types = "string int string bigint double double"
    check("top_types_per_district", expected_types, expected, incidents=rows)


def test_rolling_year_excludes_same_month_of_previous_year(check):
    rows = [incident(1, second) for second in (-366 * DAY, -366 * DAY, -1, 0, 0, 0)]
    expected = [
        ("THEFT", date(2024, 1, 1), 2, 0, 0, 2, None),
        ("THEFT", date(2024, 12, 1), 1, 0, 0, 3, None),
        ("THEFT", date(2025, 1, 1), 3, 1, 2, 4, 50.0),
    ]
    expected_types = "string date bigint bigint bigint bigint double"
    check("monthly_change_by_type", expected_types, expected, incidents=rows)


def test_weekday_hour_profile_zero_fills_missing_hours(check):
    rows = [
        incident(1),
        incident(2, 5 * DAY - 1),
        incident(3, 5 * DAY),
        *make_district_rows("008"),
    ]
    counts_by_hour = {0: (1, 0, 1, 0, 0, 0, 0), 23: (0, 0, 0, 0, 0, 0, 1)}
    expected = [("007", hour, *counts_by_hour.get(hour, [0] * 7)) for hour in range(24)]
    check(
        "district_weekday_hour_profile",
        "string int" + " bigint" * 7,
        expected,
        incidents=rows,
    )


def test_density_grid_floors_cell_indices_and_sums_only_adjacent_cells(check):
    rows = [
        incident(1, 0, HERE),
        incident(2, 0, HERE, primary_type="ARSON", arrest="true"),
    ]
    rows += [incident(3, 0, NEXT_DOOR, primary_type=None), incident(4, 0, AFAR)]
    rows += [incident(5, 0, (0, 0)), incident(6, 0, (91, 0))]
    expected = [
        (0, 0, 2, 1, 3, "ARSON"),
        (-1, 0, 1, 0, 3, None),
        (5, 5, 1, 0, 1, "THEFT"),
    ]
    check(
        "incident_density_grid",
        "int int bigint bigint bigint string",
        expected,
        incidents=rows,
    )


TWO_YEARS = [
    *(incident(1, -1, coords) for coords in (HERE, AFAR)),
    *(incident(1, 0, coords) for coords in (HERE, HERE, NEXT_DOOR, AFAR)),
]


def test_emerging_hot_cells_require_year_over_year_growth(check):
    expected = [(1, -1, 0, 2025, 1, 0, 1), (2, 0, 0, 2025, 2, 1, 1)]
    check(
        "emerging_hot_cells", "int " * 4 + "bigint " * 3, expected, incidents=TWO_YEARS
    )


def test_hit_rate_rounds_hot_cell_count_up_to_one(check):
    expected = [(2025, percent, 1, 2, 4, 50.0) for percent in (1, 5, 10)]
    check(
        "hot_cell_hit_rate",
        "int int bigint bigint bigint double",
        expected,
        incidents=TWO_YEARS,
    )


def test_blocks_join_on_exact_string_match(check):
    tables = dict(
        incidents=[dict(block=block) for block in ("A", "A", "A", "a", None)],
        violence=[dict(block="B")],
        offenders=[dict(block=block) for block in ("A", "A", "B", None)],
    )
    expected = [("A", 3, 0, 2, 1.5), ("a", 1, 0, 0, None), ("B", 0, 1, 1, 0.0)]
    check(
        "crime_per_offender_by_block",
        "string bigint bigint bigint double",
        expected,
        **tables,
    )


def test_frequent_blocks_break_ties_by_binary_sort_order(check):
    rows = [dict(block=block) for block in ("a", "Z", "É", "É", "", None)]
    expected = [(1, "É", 2, 4), (2, "Z", 1, 4), (3, "a", 1, 4)]
    check(
        "approx_frequent_blocks", "int string bigint bigint", expected, incidents=rows
    )


def test_side_table_rows_map_to_most_frequent_district_for_join_key(check):
    tables = dict(
        incidents=[
            *make_district_rows(
                "2", "2", "1", None, None, None, block="A", case_number=""
            ),
            *make_district_rows("2", "1", block="B", case_number="TIE"),
        ],
        offenders=[dict(block=block, district="9") for block in ("A", "A", "a", None)],
        violence=[dict(case_number="TIE")],
        arrests=[dict(case_number="")],
    )
    expected = [
        ("offenders", "2", 2, 3, 1.5),
        ("offenders", None, 2, None, None),
        ("violence", "1", 1, 2, 2.0),
        ("arrests", None, 1, None, None),
    ]
    check(
        "side_key_comparison", "string string bigint bigint double", expected, **tables
    )


def test_live_cases_are_deduplicated_and_excluded_once_exported(check):
    events = [message(1, 0), message(2, 9, primary_type="THEFT", arrest="true")]
    events += [message(3, 5, case_number="C2"), message(4, 0, primary_type="")]
    tables = dict(incidents=[incident(1), incident(1)], crime_events=events)
    expected = [("007", "THEFT", 2, 1, 3, 1, 33.33), ("007", None, 0, 1, 1, 0, 0.0)]
    check(
        "batch_and_live_view",
        "string string " + "bigint " * 4 + "double",
        expected,
        **tables,
    )


def test_reconciliation_treats_missing_and_empty_fields_as_unchanged(check):
    incident_values = [(1, "C1", "008"), (5, "C1", "007"), (2, "C2", "7")]
    incidents = [
        dict(
            incident_id=incident_id,
            case_number=case_number,
            district=district,
            block="",
            exported_at=timestamp_at(0),
        )
        for incident_id, case_number, district in incident_values
    ]
    events = [message(0, 0, case_number="C1", block="X"), message(1, 0), message(3, 0)]
    tables = dict(
        incidents=incidents, crime_events=[*events, message(2, 0, arrest="true")]
    )
    expected = [
        ("C1", 2, 5, "same", []),
        ("C2", 1, 2, "changed", ["district", "arrest"]),
        ("C3", 1, None, "new", []),
    ]
    expected_types = "string bigint bigint string array<string>"
    check("event_incident_reconciliation", expected_types, expected, **tables)


def test_alert_history_counts_distinct_days_and_keeps_undated_alerts(check):
    alerts = [
        stored_alert(1, 0, event_count=9),
        stored_alert(2, HOUR - 1),
        stored_alert(3, DAY),
    ]
    alerts += [
        stored_alert(4, None, event_count=None),
        stored_alert(5, HOUR, district=None),
    ]
    expected = [
        (7, 0, 3, 2, 9, timestamp_at(DAY)),
        (7, None, 1, 0, None, None),
        (None, 1, 1, 1, 5, timestamp_at(HOUR)),
    ]
    expected_types = "int int bigint bigint int timestamp"
    check("alert_history_rollup", expected_types, expected, stored_alerts=alerts)


def test_backtest_respects_window_and_cooldown_boundaries(check):
    counts_at_threshold_5 = {
        (60, 10): (2, 2),
        (60, 60): (2, 1),
        (300, 10): (4, 3),
        (300, 60): (4, 2),
    }
    expected = [
        (window, threshold, cooldown, "007", *(counts if threshold == 5 else (0, 0)))
        for (window, cooldown), counts in counts_at_threshold_5.items()
        for threshold in (5, 20, 100)
    ]
    events = messages_at([0, 15, 30, 45, 60, 61, 71, 120])
    expected_types = "int int int string bigint bigint"
    check("alert_threshold_backtest", expected_types, expected, crime_events=events)


def test_alert_evidence_ends_at_triggering_message(check):
    crime_types = ["OLD", "THEFT", "", "", "ARSON", None, "THEFT"]
    events = [
        message(
            n,
            0 if n == 0 else 60,
            case_number=f"C{min(n, 4) + n // 6}",
            primary_type=crime_type,
        )
        for n, crime_type in enumerate(crime_types)
    ]
    tables = dict(
        crime_events=events, stations=make_district_rows("007", station_name="Elm")
    )
    expected = [
        (5, "007", timestamp_at(60), 5, ["C1", "C2", "C3", "C4"], "ARSON", "Elm")
    ]
    expected_types = "bigint string timestamp int array<string> string string"
    check("alert_evidence", expected_types, expected, **tables)


MIXED_MESSAGES = [
    message(9, 0, case_number="C1", district=""),
    message(2, 5, case_number="C1", primary_type="FRAUD"),
    message(1, 5, primary_type="THEFT"),
    message(0, 7, case_number="c1", district=7),
    raw_message(3, 8, "{}"),
    raw_message(4, 9, "[]"),
]


def test_first_report_deduplication_ignores_invalid_messages(check):
    expected = [
        ("C1", 1, timestamp_at(5), "007", "THEFT"),
        ("c1", 0, timestamp_at(7), "7", None),
    ]
    expected_types = "string bigint timestamp string string"
    check("first_report_stream", expected_types, expected, crime_events=MIXED_MESSAGES)


def test_json_objects_without_district_are_counted_separately(check):
    expected = [
        ("000", 2, timestamp_at(0), timestamp_at(8)),
        ("007", 2, timestamp_at(5), timestamp_at(5)),
        ("7", 1, timestamp_at(7), timestamp_at(7)),
    ]
    expected_types = "string bigint timestamp timestamp"
    check(
        "district_event_totals_stream",
        expected_types,
        expected,
        crime_events=MIXED_MESSAGES,
    )


def test_surge_requires_five_events_and_more_than_twice_baseline(check):
    arrivals = [
        *((0, d) for d in "a" * 5 + "b" * 5),
        *((HOUR, d) for d in "a" * 5 + "b" * 4),
    ]
    tables = dict(
        incidents=make_district_rows("a", None, None, None),
        crime_events=[
            message(n, second, district=d) for n, (second, d) in enumerate(arrivals)
        ],
    )
    expected = [
        ("a", timestamp_at(0), 5, 2.5, False),
        ("b", timestamp_at(0), 5, 0.0, True),
        ("a", timestamp_at(HOUR), 5, 2.25, True),
        ("b", timestamp_at(HOUR), 4, 0.0, False),
    ]
    check(
        "district_surge_stream",
        "string timestamp bigint double boolean",
        expected,
        **tables,
    )


def test_arrest_rate_divides_before_scaling_to_percent(check):
    rows = [incident(n, arrest="true" if n < 23 else "True") for n in range(160)] + [{}]
    expected = [("THEFT", 160, 23, 14.37), (None, 1, 0, 0.0)]
    check(
        "arrest_rate_by_type", "string bigint bigint double", expected, incidents=rows
    )


def test_revision_summary_compares_only_first_and_latest_versions(check):
    rows = [
        incident(1),
        incident(1, 5, exported_at=timestamp_at(1)),
        incident(1, exported_at=timestamp_at(2)),
    ]
    rows += [
        incident(2),
        incident(2, 5, primary_type=None, arrest="true", exported_at=timestamp_at(1)),
    ]
    rows += [
        incident(3, arrest="true"),
        incident(3, exported_at=timestamp_at(1)),
        incident(4),
        incident(4),
    ]
    expected = [("THEFT", 4, 3, 1, 1, 1, 1)]
    check(
        "incident_revision_summary", "string" + " bigint" * 6, expected, incidents=rows
    )


def test_reporting_lag_percentiles_are_not_interpolated(check):
    rows = [
        *(incident(n, -n * DAY) for n in range(1, 11)),
        incident(11, date_text=None),
    ]
    rows += [incident(1, -DAY, exported_at=timestamp_at(100 * DAY))]
    expected = [("THEFT", 11, 10, 5, 9, 10)]
    check(
        "reporting_lag_profile",
        "string bigint bigint int int int",
        expected,
        incidents=rows,
    )


def test_violence_audit_uses_best_incident_match_within_case(check):
    incidents = [
        *make_district_rows("7", "007", case_number="A"),
        *make_district_rows("007", case_number="B"),
    ]
    incidents += [
        *make_district_rows("008", case_number="C"),
        *make_district_rows("7", case_number=""),
    ]
    violence = [
        dict(district="7", case_number=case_number)
        for case_number in (*"ABBCD", "", None)
    ]
    tables = dict(incidents=incidents, violence=violence)
    check(
        "violence_case_audit",
        "string" + " bigint" * 5,
        [("7", 7, 1, 2, 1, 3)],
        **tables,
    )

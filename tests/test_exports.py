"""Tests for the export jobs. The malformed files are synthetic."""

import json

import pytest

from beatwatch.plans.exports import loading
from beatwatch.plans.exports.audits import export_column_profile, export_file_audit
from beatwatch.plans.exports.loading import (
    clean_export_files,
    load_incident_files,
    publish_crime_events,
)
from beatwatch.plans.reports.rankings import arrest_rate_by_district
from beatwatch.plans.serving.refresh import batch_layer_refresh
from beatwatch.session import session_settings
from beatwatch.sources.export_files import read_export_files
from beatwatch.sources.stores import FolderStore
from beatwatch.streaming.intake import event_digest_stream
from tests.builders import HEADER, export_file
from tests.checking import assert_matches_sql_definition, assert_rows, stopped_at

HEADER_COLUMNS = HEADER.split(",")


@pytest.fixture
def delivery(source_of):
    reordered_header = "Note,Dis\0trict," + HEADER.replace("District,", "")
    return source_of(
        export_lines=[
            *export_file(
                1, HEADER, 'C1,,"A ""B"", C",THEFT,007,true,"",2,extra', "", "\0\0"
            ),
            *export_file(
                2, reordered_header, b"x,014,C2,, CAF\xc9\\", b"x,014,C2,, CAF\xc9\\"
            ),
            *export_file(3, "Case Number,District,date", "C3,001,today"),
            *export_file(4, "C4,no header", first_line_no=2),
            *export_file(5, HEADER),
        ]
    )


def read_part_files(folder):
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(folder.glob("part-*"))
    )


def test_strips_nul_bytes_before_detecting_encoding(spark, source_of):
    lines = [
        b"x\0y",
        b"caf\xe9",
        b"caf\xc3\0\xa9 ",
        b"\0\0",
        b"\xe9\0t\xe9",
        b"\xed\xa0\x80",
    ]
    cleaned = clean_export_files(spark, source_of(export_lines=export_file(1, *lines)))
    assert [row[2:] for row in sorted(cleaned.collect())] == [
        ("xy", "utf-8", 1),
        ("café", "latin-1", 0),
        ("café ", "utf-8", 1),
        ("", "utf-8", 2),
        ("été", "latin-1", 1),
        ("í\xa0\x80", "latin-1", 0),
    ]


def test_cleaning_never_overwrites_input(spark, target):
    with pytest.raises(ValueError, match="would change the raw exports"):
        clean_export_files(
            spark, {"export_lines": f"{target}/cleaned_exports/*.csv"}, target
        )


def test_line_numbers_are_sequential_across_input_splits(spark, tmp_path):
    lines = [b"%d,caf\xe9\0" % i for i in range(3000)]
    (tmp_path / "big.csv").write_bytes(b"\r\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_export_files(spark, f"{tmp_path}/*.csv")
        assert_rows(df.drop("file_id"), enumerate(lines, start=1))


def test_resolves_columns_by_name_and_rejects_files_with_missing_columns(
    spark, delivery, target, caplog
):
    load_incident_files(spark, delivery, target)
    short_record = ("C2", None, " CAFÉ\\", None, "014", None, None, None)
    full_record = ("C1", None, 'A "B", C', "THEFT", "007", "true", None, "2")
    reloaded = load_incident_files(spark, delivery, target)
    assert_rows(
        reloaded, [(1, 2, *full_record), (2, 2, *short_record), (2, 3, *short_record)]
    )
    missing_columns = "Date, Block, Primary Type, Arrest, Latitude, Longitude"
    rejected = spark.read.parquet(f"{target}/refused_files")
    assert_rows(rejected, [(3, missing_columns), (4, ", ".join(HEADER_COLUMNS))])
    assert f"Refused file 3, which lacks {missing_columns}" in caplog.text


def test_reports_can_read_loaded_incidents(spark, tmp_path, target):
    (tmp_path / "monday.csv").write_text(f"{HEADER}\nC1,,,,007,true\nC2,,,,007,false\n")
    load_incident_files(spark, {"export_lines": f"{tmp_path}/*.csv"}, target)
    assert_rows(arrest_rate_by_district(spark, target), [("007", 2, 1, 50.0)])


def test_publishes_each_record_with_eight_string_fields(
    spark, delivery, target, capsys
):
    assert publish_crime_events(spark, delivery, target).count() == 5
    assert "Published 5 messages" in capsys.readouterr().out
    topic = spark.read.parquet(f"{target}/crime_events")
    payloads = [json.loads(row.payload) for row in topic.collect()]
    blank_payload = dict.fromkeys(HEADER.lower().replace(" ", "_").split(","), "")
    assert (
        blank_payload in payloads
        and dict(blank_payload, case_number="C3", district="001") in payloads
    )
    assert "[007] THEFT - C1" in [
        row.line for row in event_digest_stream(spark, target).collect()
    ]


def test_audit_counts_each_type_of_data_quality_issue(spark, delivery):
    missing_columns = [
        name for name in HEADER_COLUMNS if name not in ("Case Number", "District")
    ]
    expected = [
        (1, 1, 2, 1, 0, 0, 1, 0, []),
        (2, 2, 0, 1, 2, 2, 0, 1, []),
        (3, 1, 0, 0, 0, 0, 0, 0, missing_columns),
        (4, 1, 0, 0, 0, 0, 1, 0, HEADER_COLUMNS),
        (5, 0, 0, 0, 0, 0, 0, 0, []),
    ]
    assert_rows(export_file_audit(spark, delivery), expected)


def test_profile_counts_quoted_empty_and_missing_fields_as_null(spark, delivery):
    profile = export_column_profile(spark, delivery).filter("column_name = 'Latitude'")
    counts = profile.select("file_id", "position", "filled_values", "null_values")
    assert_rows(counts, [(1, 7, 0, 1), (2, 8, 0, 2), (5, 7, 0, 0)])


def test_rerun_after_interrupted_refresh_produces_same_manifest(spark, town, target):
    with stopped_at(FolderStore, "replace", call=4, after=True):
        batch_layer_refresh(spark, town, target)
    assert_matches_sql_definition(
        batch_layer_refresh(spark, town, target), "batch_layer_refresh", town
    )


def test_refresh_fits_requested_number_of_hotspots(spark, town):
    manifest = batch_layer_refresh(spark, town, k=3, summary_cells=64)
    assert manifest.filter("table_name = 'hotspots'").first().row_count == 3


def test_message_ids_follow_file_and_line_order_and_are_never_reused(
    spark, source_of, target
):
    lines = [*export_file(9, HEADER, "C", "D"), *export_file(-3, HEADER, "A", "", "B")]
    source = source_of(export_lines=lines[::-1])
    for _ in range(2):
        publish_crime_events(spark, source, target)
    published = (
        spark.read.parquet(f"{target}/crime_events").orderBy("message_id").collect()
    )
    assert (
        "".join(json.loads(row.payload)["case_number"] for row in published)
        == "ABCDABCD"
    )


def test_failed_load_preserves_existing_incidents(
    spark, source_of, target, monkeypatch
):
    source = source_of(export_lines=export_file(1, HEADER, "C1"))
    failing_df = load_incident_files(spark, source, target).selectExpr(
        "* EXCEPT (block)", "raise_error('simulated fault') AS block"
    )
    monkeypatch.setattr(loading, "export_records", lambda *_, **__: failing_df)
    with pytest.raises(Exception, match="simulated fault"):
        load_incident_files(spark, source, target)
    assert_rows(
        spark.read.parquet(f"{target}/incidents").select("case_number"), [("C1",)]
    )

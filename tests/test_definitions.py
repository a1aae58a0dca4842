"""Tests for every job against its SQL definition on realistic, skewed and empty tables."""

import json
import random

import pytest

from beatwatch.catalog import JOBS
from tests.builders import COLUMNS, timestamp_at, date_text, read_rows, write_tables
from tests.checking import SQL_DEFINITIONS


@pytest.fixture(scope="module")
def lopsided(town, tmp_path_factory):
    """Skew `town` with duplicates and a third of its rows on one district, case, location or timestamp."""
    tables = {name: read_rows(town, name) for name in COLUMNS}
    rng = random.Random(1)
    hot_key_payload = json.dumps(
        {"case_number": "BUSY", "district": "014", "primary_type": "THEFT"}
    )
    skew_overrides = {
        "incidents": [
            dict(district="014"),
            dict(case_number="BUSY"),
            dict(date_text=date_text(-(10**8)), primary_type="THEFT"),
            dict(latitude="38.4", longitude="-96.65"),
        ],
        "arrests": [dict(case_number="BUSY")],
        "crime_events": [
            dict(payload=hot_key_payload),
            dict(arrived_at=timestamp_at(500_000)),
        ],
        "feed_messages": [
            dict(partition_id=0),
            dict(fetched_at=timestamp_at(1_500_000)),
        ],
        "stored_alerts": [dict(district=14), dict(raised_at=timestamp_at(0))],
    }
    for name, overrides in skew_overrides.items():
        for row in tables[name]:
            rng.seed(next(iter(row.values())))
            for override in overrides:
                row.update(override if rng.random() < 1 / 3 else {})
    tables["incidents"] += tables["incidents"][:1] * 500
    return write_tables(tmp_path_factory.mktemp("lopsided"), **tables)


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(COLUMNS, []))


def test_every_sql_definition_has_a_job():
    assert set(SQL_DEFINITIONS) <= set(JOBS)

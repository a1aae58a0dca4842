"""Helpers for building synthetic test rows and writing them as input tables."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 1, 1)
HEADER = "Case Number,Date,Block,Primary Type,District,Arrest,Latitude,Longitude"

COLUMNS = {
    "incidents": "incident_id case_number date_text block primary_type description "
    "location_description arrest domestic district latitude longitude exported_at",
    "export_lines": "file_id line_no raw_line",
    "crime_events": "message_id arrived_at payload",
    "feed_messages": "message_id arrived_at payload partition_id fetched_at",
    "arrests": "arrest_id case_number date_text race charge",
    "violence": "victim_id case_number date_text block district injury",
    "offenders": "offender_id block district date_text",
    "stations": "district station_name address latitude longitude",
    "stored_alerts": "alert_id district raised_at event_count threshold severity",
    "alert_logs": "log_id doc",
}


def _column_type(table, column):
    if column.endswith("_at"):
        return pa.timestamp("us")
    if column.endswith(("_id", "_no")) and column != "log_id":
        return pa.int64()
    if table == "stored_alerts" and column != "severity":
        return pa.int32()
    return pa.binary() if column == "raw_line" else pa.string()


def write_tables(source_dir, **tables):
    """Append rows, given as dicts, to the tables in `source_dir`. Omitted columns are null."""
    for name, rows in tables.items():
        schema = pa.schema(
            [(col, _column_type(name, col)) for col in COLUMNS[name].split()]
        )
        table_dir = Path(source_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), part_path)
    return str(source_dir)


def read_rows(source_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def date_text(seconds):
    return timestamp_at(seconds).strftime("%m/%d/%Y %I:%M:%S %p")


def incident(incident_id, second=0, place=(38.4, -96.6), **overrides):
    defaults = dict(
        case_number=f"C{incident_id}",
        date_text=date_text(second),
        block="001XX N ELM ST",
        primary_type="THEFT",
        arrest="false",
        district="007",
        latitude=str(place[0]),
        longitude=str(place[1]),
        exported_at=START,
    )
    return dict(defaults, incident_id=incident_id, **overrides)


def message(message_id, second, **fields):
    payload = json.dumps({"case_number": f"C{message_id}", "district": "007", **fields})
    return raw_message(message_id, second, payload)


def raw_message(message_id, second, payload):
    return dict(message_id=message_id, arrived_at=timestamp_at(second), payload=payload)


def messages_at(seconds, first_id=0, **fields):
    return [
        message(msg_id, second, **fields)
        for msg_id, second in enumerate(seconds, first_id)
    ]


def export_file(file_id, *lines, first_line_no=1):
    raw_lines = [line.encode() if isinstance(line, str) else line for line in lines]
    numbered = enumerate(raw_lines, first_line_no)
    return [
        dict(file_id=file_id, line_no=line_no, raw_line=line)
        for line_no, line in numbered
    ]


def stored_alert(alert_id, second, district=7, event_count=5):
    raised_at = None if second is None else timestamp_at(second)
    values = dict(district=district, raised_at=raised_at, event_count=event_count)
    return dict(values, alert_id=alert_id, threshold=5, severity="HIGH")


def log_entry(log_id, second, **fields):
    defaults = dict(
        district=7,
        timestamp=timestamp_at(second).isoformat(),
        event_count=5,
        threshold=5,
    )
    return dict(
        log_id=log_id, doc=json.dumps({**defaults, "severity": "HIGH", **fields})
    )

"""Encoding, decoding and validation of event messages, for batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwatch.functions.json_text import to_json_document, parse_json_object
from beatwatch.operators.frames import with_columns_no_pushdown
from beatwatch.schemas import EVENT_FIELDS

ARRIVAL_ORDER = ("arrived_at", "message_id")
VALID = "valid"
MISSING_FIELD = "missing_field"
PARSE_ERROR = "parse_error"


def event_payload(*extra_cols: str) -> Column:
    """Serialise an incident to JSON: eight string fields, with nulls as `""`, plus `extra_cols`."""
    fields = [
        F.expr(f"coalesce({column}, '') AS {name}")
        for name, column in EVENT_FIELDS.items()
    ]
    return to_json_document(*fields, *extra_cols)


def decode_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse `case_number`, `district` and `fields` from each message as strings, and add `status`.

    The status is `parse_error` unless the payload is a single standard JSON object, `missing_field`
    if it has no case number or no district, and otherwise `valid`. The whole payload is validated,
    but only the requested subset of the eight declared fields is extracted into columns.
    """
    event = parse_json_object(
        "payload", dict.fromkeys(("case_number", "district", *fields))
    )
    return with_columns_no_pushdown(messages, event=event).selectExpr(
        "message_id",
        "arrived_at",
        "payload",
        "event.*",
        f"""CASE WHEN event IS NULL THEN '{PARSE_ERROR}'
                 WHEN event.case_number <> '' AND event.district <> '' THEN '{VALID}'
                 ELSE '{MISSING_FIELD}' END AS status""",
    )


def get_parseable_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the decoded messages that are JSON objects, including those with missing fields."""
    decoded = decode_events(messages, *fields)
    return decoded.filter(f"status <> '{PARSE_ERROR}'").drop("payload", "status")


def get_valid_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the decoded messages that have a case number and a district. Duplicates are kept."""
    return (
        decode_events(messages, *fields)
        .filter(f"status = '{VALID}'")
        .drop("payload", "status")
    )

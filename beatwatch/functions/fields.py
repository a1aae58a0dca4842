"""Parse raw text fields into typed columns. Invalid values become null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRIME_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
LOG_TIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?\z"
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def parse_crime_time(text: Column | str = "date_text") -> Column:
    """Strictly parse a timestamp such as `01/02/2024 12:05:00 AM`."""
    text = as_column(text)
    # The parser alone would also accept a lower-case "pm" and years of more than four digits.
    return F.when(
        F.substring(text, 20, 4).isin(" AM", " PM"),
        F.try_to_timestamp(text, F.lit(CRIME_TIME_FORMAT)),
    )


def parse_log_time(text: Column | str) -> Column:
    """Parse a log timestamp: a date, `T` or a space, then a time with optional fractional seconds."""
    text = as_column(text)
    return F.when(text.rlike(LOG_TIME_PATTERN), text.try_cast("timestamp"))


def weekday_name(timestamp: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    return F.get(F.split(F.lit(",".join(WEEKDAYS)), ","), F.weekday(timestamp))


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the year, month and weekday columns used as grouping keys in the trends tables."""
    return dict(
        year=F.year(timestamp),
        month=F.month(timestamp),
        day_of_week=weekday_name(timestamp),
    )


def is_arrest(flag: Column | str = "arrest") -> Column:
    """Check whether the flag is exactly `true`; `True`, `Y` and null do not count as arrests."""
    return as_column(flag).eqNullSafe("true")


def is_non_empty(text: Column | str) -> Column:
    """Check whether a string is neither null nor empty. Whitespace counts as non-empty."""
    return F.coalesce(text, F.lit("")) != ""


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def parse_integer(text: Column | str) -> Column:
    """Cast a string to an integer, so that `007`, `7` and `007 ` all become 7."""
    return as_column(text).try_cast("int")


def to_microseconds(seconds: float) -> int:
    """Convert seconds to microseconds, the unit used for timestamp comparisons."""
    return round(seconds * 1_000_000)

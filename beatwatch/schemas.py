"""Shared schemas for export columns, event fields and serving tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The eight declared columns of an incident export: CSV header -> incident table column.
EXPORT_COLUMNS = {
    "Case Number": "case_number",
    "Date": "date_text",
    "Block": "block",
    "Primary Type": "primary_type",
    "District": "district",
    "Arrest": "arrest",
    "Latitude": "latitude",
    "Longitude": "longitude",
}

# Event messages contain the same eight values: JSON field -> incident table column.
EVENT_FIELDS = {
    "date" if column == "date_text" else column: column
    for column in EXPORT_COLUMNS.values()
}


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, and primary key."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast `df` to this schema, filling missing optional columns with null."""
        missing_columns = set(self.optional) - set(df.columns)
        return self._select(df, missing_columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins."""
        return self._select(spark.range(0), set(self.columns)).filter("false")

    def _select(self, df: DataFrame, missing_columns: set[str]) -> DataFrame:
        expressions = {
            name: "NULL" if name in missing_columns else f"`{name}`"
            for name in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({expressions[name]} AS {sql_type}) AS `{name}`"
                for name, sql_type in self.columns.items()
            )
        )


# Broker message schema: offset, arrival time and text payload.
MESSAGE_COLUMNS = dict(message_id="bigint", arrived_at="timestamp", payload="string")

CRIME_TRENDS = Table(
    "crime_trends",
    dict(year="int", month="int", day_of_week="string", crime_count="bigint"),
)
HOURLY_CRIME_TRENDS = Table(
    "crime_trends",
    dict(
        year="int", month="int", day_of_week="string", hour="int", crime_count="bigint"
    ),
)
ARREST_RATES = Table(
    "arrest_rates",
    dict(
        crime_type="string",
        total_crimes="bigint",
        total_arrests="bigint",
        arrest_rate="decimal(10,2)",
    ),
)
ARREST_RATES_BY_RACE = Table(
    "arrest_rates",
    dict(
        crime_type="string", district="int", race="string", arrest_rate="decimal(5,2)"
    ),
)
CORRELATIONS = Table(
    "correlations",
    dict(
        district="string",
        crime_count="bigint",
        arrest_count="bigint",
        arrest_rate="double",
    ),
)
LONG_CORRELATIONS = Table(
    "correlations",
    dict(correlation_type="string", district="int", value="double", metadata="string"),
)
HOTSPOTS = Table(
    "hotspots",
    dict(cluster_id="int", latitude="double", longitude="double", crime_count="bigint"),
)
ALERTS = Table(
    "alerts",
    dict(
        alert_id="bigint",
        district="int",
        raised_at="timestamp",
        event_count="int",
        threshold="int",
        severity="string",
        message_id="bigint",
    ),
    key=("raised_at", "alert_id"),
    optional=("message_id",),
)
# Legacy alerts schema used by older deployments, with a serial ID.
SERIAL_ALERTS = Table(
    "alerts",
    dict(
        id="bigint",
        district="int",
        timestamp="timestamp",
        event_count="int",
        threshold="int",
        severity="string",
    ),
    key=("id",),
)

# Log document fields. The timestamp is an ISO 8601 string.
DOCUMENT_FIELDS = dict(
    district="int",
    timestamp="string",
    event_count="int",
    threshold="int",
    severity="string",
)
ALERT_DOCUMENTS = Table(
    "alert_logs", dict(log_id="string", **DOCUMENT_FIELDS), key=("log_id",)
)
ALERT_LOGS = Table(
    "alert_logs",
    dict(log_id="string", doc="string", **DOCUMENT_FIELDS),
    key=("log_id",),
    optional=tuple(DOCUMENT_FIELDS),
)

"""Streaming jobs that maintain tables of running totals.

The jobs are independent of message order and use no watermark, so late messages are never
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwatch.functions.fields import parse_crime_time, is_arrest, null_if_empty
from beatwatch.functions.measures import to_wide_decimal
from beatwatch.operators.corrections import (
    CORRECTION_SETTINGS,
    compute_case_corrections,
)
from beatwatch.operators.events import (
    ARRIVAL_ORDER,
    get_parseable_events,
    get_valid_events,
)
from beatwatch.operators.incidents import roll_up_totals
from beatwatch.schemas import ARREST_RATES, Table
from beatwatch.sources.merged_table import BY_YEAR
from beatwatch.sources.stores import Target
from beatwatch.sources.tables import Source, read_table
from beatwatch.streaming.runner import (
    LARGE_STATE_SETTINGS,
    Batch,
    StreamJob,
    StreamOptions,
)
from beatwatch.workspace import cached, checkpoint

NO_DISTRICT = "000"

_DISTRICT_HOUR_KEY = ["hour_start", "district"]

DISTRICT_TOTALS = Table(
    "district_event_totals",
    dict(
        district="string",
        event_count="bigint",
        first_arrived_at="timestamp",
        last_arrived_at="timestamp",
    ),
)
LIVE_ARREST_RATES = Table(
    "live_arrest_rates", ARREST_RATES.columns, key=("crime_type",)
)
HOURLY_COUNTS = Table(
    "hourly_event_counts",
    dict(
        district="string",
        hour_start="timestamp",
        on_time_count="bigint",
        late_count="bigint",
        last_batch="string",
    ),
    key=tuple(_DISTRICT_HOUR_KEY),
)
UNDATED_EVENTS = Table(
    "undated_events",
    dict(
        message_id="bigint",
        arrived_at="timestamp",
        case_number="string",
        district="string",
        date="string",
    ),
    key=ARRIVAL_ORDER,
)
DISTRICT_SURGES = Table(
    "district_surges",
    dict(
        district="string",
        hour_start="timestamp",
        event_count="bigint",
        expected_count="double",
        surge="boolean",
        last_batch="string",
    ),
    key=tuple(_DISTRICT_HOUR_KEY),
)


def district_event_totals_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain each district's all-time message count in `district_event_totals`.

    Every JSON object is counted; those without a district are grouped under `000`.
    """
    job = StreamJob(spark, "district_event_totals", source, target, options)

    def aggregate_by_district(messages: DataFrame) -> DataFrame:
        district = F.coalesce(null_if_empty("district"), F.lit(NO_DISTRICT)).alias(
            "district"
        )
        return (
            get_parseable_events(messages)
            .groupBy(district)
            .agg(
                F.count("*").alias("event_count"),
                F.min("arrived_at").alias("first_arrived_at"),
                F.max("arrived_at").alias("last_arrived_at"),
            )
        )

    def process_batch(batch: Batch) -> None:
        job.store.replace(DISTRICT_TOTALS, batch.rows)

    job.run(aggregate_by_district(job.messages()), process_batch, mode="complete")
    return job.store.read(DISTRICT_TOTALS)


def live_arrest_rates_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain arrest rates by crime type in `live_arrest_rates`, counting each case once.

    A follow-up message retracts the case from its previous crime type and arrest count. Each
    micro-batch looks up only its own cases and upserts only the crime types that changed.
    """
    job = StreamJob(spark, "live_arrest_rates", source, target, options)
    state = job.state(LIVE_ARREST_RATES)
    reports = get_valid_events(job.messages(), "primary_type", "arrest").withColumns(
        dict(crime_type=null_if_empty("primary_type"), arrested=is_arrest())
    )

    def process_batch(batch: Batch) -> None:
        prior_df = state.before(batch.number)
        totals = roll_up_totals(
            batch.rows.unionByName(prior_df.drop("arrest_rate")), "crime_type"
        )
        changes = state.save(batch.number, totals).exceptAll(prior_df)
        job.store.upsert(
            LIVE_ARREST_RATES, changes.selectExpr("*", "total_crimes = 0 AS deleted")
        )

    job.run(
        compute_case_corrections(reports),
        process_batch,
        settings=LARGE_STATE_SETTINGS | CORRECTION_SETTINGS,
    )
    return job.store.read(LIVE_ARREST_RATES)


def event_time_counts_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    late_after_hours: int = 2,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count events by district and by the hour of the crime, in `hourly_event_counts`.

    A message is late if it arrives `late_after_hours` or more after the start of that hour. Reports
    can arrive years late, so the output table serves as the state. Valid messages without a
    parseable date are written to `undated_events`.
    """
    job = StreamJob(spark, "hourly_event_counts", source, target, options)
    hourly_table = job.files.merged(HOURLY_COUNTS, "hour_start", BY_YEAR)
    is_late = f"arrived_at >= hour_start + INTERVAL {late_after_hours} HOURS"

    def get_events_with_hour(messages: DataFrame) -> DataFrame:
        hour_start = F.date_trunc("hour", parse_crime_time("date"))
        return get_valid_events(messages, "date").withColumn("hour_start", hour_start)

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as events:
            job.store.append(
                UNDATED_EVENTS, events.filter("hour_start IS NULL"), batch.name
            )
            counts = events.groupBy(*_DISTRICT_HOUR_KEY).agg(
                F.expr(f"count_if(NOT {is_late}) AS on_time_count"),
                F.expr(f"count_if({is_late}) AS late_count"),
                F.lit(batch.name).alias("batch"),
            )
            hourly_table.merge(
                checkpoint(counts.filter("hour_start IS NOT NULL")),
                _add_counts_idempotently,
            )

    job.run(get_events_with_hour(job.messages()), process_batch)
    return hourly_table.read().drop("last_batch", "period")


def _add_counts_idempotently(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a micro-batch's counts to the stored counts, skipping rows it has already updated."""
    count_cols = [name for name in counts.columns if name.endswith("_count")]
    increments = counts.withColumnsRenamed({name: f"new_{name}" for name in count_cols})
    is_new_batch = "batch IS NOT NULL AND batch IS DISTINCT FROM last_batch"
    return stored.join(increments, _DISTRICT_HOUR_KEY, "full").selectExpr(
        *_DISTRICT_HOUR_KEY,
        *(
            f"coalesce({name}, 0) + if({is_new_batch}, new_{name}, 0) AS {name}"
            for name in count_cols
        ),
        "coalesce(batch, last_batch) AS last_batch",
    )


def district_surge_stream(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    times_expected: int = 2,
    min_events: int = 5,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Compare each district's hourly volume with its historical baseline, in `district_surges`.

    The expected count is the hour's citywide message count times the district's share of all
    incidents. A surge requires at least `min_events` messages and more than `times_expected` times
    the expected count.
    """
    job = StreamJob(spark, "district_surges", source, target, options)
    surge_table = job.files.merged(DISTRICT_SURGES, "hour_start")
    incidents = read_table(spark, source, "incidents")
    baseline_df = checkpoint(
        incidents.groupBy("district").agg(F.count("*").alias("past_crimes"))
    )
    total_crimes = baseline_df.agg(F.sum("past_crimes")).first()[0] or 1

    def merge_and_flag_surges(stored: DataFrame, increments: DataFrame) -> DataFrame:
        counts = _add_counts_idempotently(stored, increments).join(
            baseline_df, "district", "left"
        )
        city_events = F.sum("event_count").over(Window.partitionBy("hour_start"))
        past_crimes = F.zeroifnull("past_crimes")
        scaled_threshold = to_wide_decimal(city_events) * past_crimes * times_expected
        exceeds_threshold = (
            to_wide_decimal("event_count") * total_crimes > scaled_threshold
        )
        return counts.withColumns(
            dict(
                expected_count=city_events * (past_crimes / total_crimes),
                surge=(F.col("event_count") >= min_events) & exceeds_threshold,
            )
        )

    def process_batch(batch: Batch) -> None:
        events = batch.rows.withColumn("hour_start", F.date_trunc("hour", "arrived_at"))
        counts = events.groupBy(*_DISTRICT_HOUR_KEY).agg(
            F.count("*").alias("event_count")
        )
        surge_table.merge(
            checkpoint(counts.withColumn("batch", F.lit(batch.name))),
            merge_and_flag_surges,
        )

    job.run(get_valid_events(job.messages()), process_batch)
    return surge_table.read().drop("last_batch", "period")

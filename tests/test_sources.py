"""Tests for readers, stores and topics. Database tests use Derby embedded in the test JVM."""

import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from beatwatch.schemas import ALERT_LOGS, ALERTS, Table
from beatwatch.session import session_settings
from beatwatch.sources import files
from beatwatch.sources.step_state import Journal, BatchState
from beatwatch.sources.stores import (
    FolderStore,
    SchemaMismatchError,
    open_folder,
    open_store,
)
from beatwatch.sources.tables import read_csv, read_table, create_small_df
from beatwatch.sources.topics import FolderTopic, from_kafka_records, open_topic
from beatwatch.workspace import shared_folder
from tests.builders import timestamp_at, incident, messages_at, stored_alert
from tests.checking import assert_rows, stopped_at

READINGS = Table("readings", dict(id="bigint", taken_at="timestamp"), key=("id",))
DAY = 86_400


def make_readings_df(spark, *id_day_pairs):
    return create_small_df(
        spark,
        [(key, timestamp_at(day * DAY)) for key, day in id_day_pairs],
        READINGS.ddl,
    )


def newer_wins(stored, new):
    return stored.join(new, "id", "left_anti").unionByName(new)


@pytest.fixture(params=["folder", "database"])
def store(request, spark, target):
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return open_store(spark, target if request.param == "folder" else jdbc_url)


def test_read_csv_returns_strings_and_unescapes_doubled_quotes(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text('Case Number,Note,Count\nC1,"a ""b"", c",007\nC2,,""\n')
    df = read_csv(spark, str(path))
    assert df.columns == ["Case_Number", "Note", "Count"]
    assert_rows(df, [("C1", 'a "b", c', "007"), ("C2", None, None)])


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("District,Arrest\n007,true\n")
    (tmp_path / "b.csv").write_text("Arrest,District\ntrue,007\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(spark, f"{tmp_path}/*.csv").collect()


def test_source_mapping_overrides_individual_table_paths(spark, source_of, town):
    source = {
        "incidents": f"{source_of(incidents=[incident(1)])}/incidents.parquet",
        "*": town,
    }
    assert read_table(spark, source, "incidents").count() == 1
    assert read_table(spark, source, "stations").count() == 25
    with pytest.raises(FileNotFoundError, match="no table weather"):
        read_table(spark, source, "weather")


def test_read_table_renames_legacy_alert_columns(spark):
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    create_small_df(
        spark, [(1, timestamp_at(0))], "id int, timestamp timestamp"
    ).write.jdbc(jdbc_url, "alerts")
    alerts_df = read_table(spark, jdbc_url, "stored_alerts")
    assert_rows(alerts_df.select("alert_id", "raised_at"), [(1, timestamp_at(0))])


def test_timestamps_are_read_as_utc_regardless_of_session_time_zone(spark, source_of):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        events_df = read_table(
            spark, source_of(crime_events=messages_at([0])), "crime_events"
        )
        assert_rows(
            events_df.selectExpr("unix_seconds(arrived_at)"), [(1_735_689_600,)]
        )


def test_table_starts_empty_and_replace_overwrites_all_rows(spark, store):
    assert store.read(READINGS).isEmpty()
    store.replace(READINGS, make_readings_df(spark, (1, 0), (2, 0)))
    assert_rows(
        store.replace(READINGS, make_readings_df(spark, (3, 1))),
        [(3, timestamp_at(DAY))],
    )


@pytest.mark.parametrize("how", ["left_anti", "full"])
def test_join_with_empty_table_is_optimized_away(spark, how):
    joined_df = spark.range(3).join(READINGS.empty(spark), "id", how)
    assert "Join" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_failed_replace_preserves_existing_table(spark, store):
    store.replace(READINGS, make_readings_df(spark, (1, 0)))
    failing_df = spark.range(1).selectExpr(
        "id", "raise_error('simulated fault') AS taken_at"
    )
    with pytest.raises(Exception, match="simulated fault"):
        store.replace(READINGS, failing_df)
    assert_rows(store.read(READINGS), [(1, timestamp_at(0))])


@pytest.mark.parametrize("move", [1, 2])
def test_replace_interrupted_during_swap_preserves_existing_table(spark, target, move):
    store = open_store(spark, target)
    for key in (1, 2):
        store.replace(READINGS, make_readings_df(spark, (key, 0)))
    with stopped_at(files, "move", move):
        store.replace(READINGS, make_readings_df(spark, (3, 0)))
    for reader in (store, open_store(spark, target)):
        assert_rows(reader.read(READINGS), [(2, timestamp_at(0))])
    assert_rows(
        store.replace(READINGS, make_readings_df(spark, (4, 0))), [(4, timestamp_at(0))]
    )


@pytest.mark.parametrize("by_merging", [False, True])
def test_run_retains_prior_version_and_deletes_only_its_intermediate_versions(
    spark, target, by_merging
):
    for days in [(0,), (1, 2, 3), (4, 5)]:
        store = open_folder(spark, target)
        for df in (make_readings_df(spark, (1, day)) for day in days):
            if by_merging:
                store.merged(READINGS, "taken_at").merge(df, newer_wins)
            else:
                store.replace(READINGS, df)
    assert_rows(store.read(READINGS), [(1, timestamp_at(5 * DAY))])
    previous_versions_df = store.read_folder(READINGS, store.path("_previous/readings"))
    assert_rows(
        previous_versions_df, [(1, timestamp_at(0)), (1, timestamp_at(3 * DAY))]
    )
    assert not any((target / "_next").iterdir())


def test_run_preserves_files_staged_by_interrupted_run(spark, target):
    interrupted_run, resumed_run = (
        open_folder(spark, target).versions for _ in range(2)
    )
    staging_dir = interrupted_run.staging()
    files.write_marker(spark, interrupted_run.path(f"{staging_dir}/note"), "first")
    resumed_run.release(staging_dir)
    resumed_run.switch(staging_dir, "notes")
    with resumed_run.replacing("notes") as folder:
        files.write_marker(spark, f"{folder}/note", "second")
    assert sorted(path.read_text() for path in target.rglob("note")) == [
        "first",
        "second",
    ]


def test_read_raises_on_schema_mismatch(spark, store):
    store.replace(Table(READINGS.name, dict(id="bigint")), spark.range(1))
    with pytest.raises(SchemaMismatchError, match="lacks taken_at"):
        store.read(READINGS)


def test_upsert_inserts_updates_and_deletes_by_key(spark, store):
    table = Table("totals", dict(name="string", total="int"), key=("name",))
    initial_rows = [("kept", 1, False), (None, 2, False), ("gone", 3, False)]
    for changes in (
        initial_rows,
        *[[(None, 4, False), ("gone", 0, True), ("new", 5, False)]] * 2,
    ):
        store.upsert(
            table, create_small_df(spark, changes, f"{table.ddl}, deleted boolean")
        )
    assert_rows(store.read(table), [("kept", 1), (None, 4), ("new", 5)])
    assert store.summary(table, "total") == (3, 5)


def test_jdbc_read_is_partitioned(spark):
    jdbc_store = open_store(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    stored_df = jdbc_store.replace(
        READINGS, make_readings_df(spark, (None, 0), *((n, 0) for n in range(160)))
    )
    partition_sizes = [
        row[1] for row in stored_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 161 and len(partition_sizes) == 16


def test_append_is_idempotent_per_delivery(spark, store):
    for delivery_id in ("first", "second", "second"):
        logs_df = create_small_df(
            spark, [(delivery_id, "{}")], "log_id string, doc string"
        )
        store.append(ALERT_LOGS, logs_df, delivery_id)
    assert_rows(
        store.read(ALERT_LOGS).select("log_id", "doc"),
        [("first", "{}"), ("second", "{}")],
    )


def test_insert_missing_uses_null_safe_key_matching(spark, store, source_of):
    alerts = [stored_alert(1, 0), stored_alert(2, None), stored_alert(3, 9)]
    for batch in (alerts[:2], alerts):
        source = source_of(stored_alerts=batch)
        store.insert_missing(ALERTS, read_table(spark, source, "stored_alerts"))
    assert_rows(store.read(ALERTS).select("alert_id"), [(1,), (2,), (3,)])


def test_open_folder_rejects_jdbc_url(spark):
    with pytest.raises(ValueError, match="must be a folder"):
        open_folder(spark, "jdbc:derby:memory:unused")


def test_merge_skips_unaffected_partitions_and_clears_emptied_ones(spark, target):
    table = FolderStore(spark, str(target)).merged(READINGS, "taken_at")
    table.merge(make_readings_df(spark, (1, 0), (2, 40), (3, 70)), newer_wins)
    january_files = set((target / "readings/period=202501").iterdir())
    table.merge(make_readings_df(spark, (2, 71), (4, 100)), newer_wins)
    assert set((target / "readings/period=202501").iterdir()) == january_files
    expected_df = make_readings_df(spark, (1, 0), (2, 71), (3, 70), (4, 100))
    assert_rows(table.read().drop("period"), expected_df.collect())


def test_merge_recovers_partition_lost_by_interrupted_merge(spark, target):
    table = FolderStore(spark, str(target)).merged(READINGS, "taken_at")
    table.merge(make_readings_df(spark, (1, 0), (2, 1)), newer_wins)
    with stopped_at(files, "move", call=2):
        table.merge(make_readings_df(spark, (2, 2)), newer_wins)
    assert not (target / "readings/period=202501").exists()
    table.merge(make_readings_df(spark, (3, 40)), newer_wins)
    assert_rows(
        table.read().drop("period"),
        make_readings_df(spark, (1, 0), (2, 2), (3, 40)).collect(),
    )


def test_batch_state_reuses_slots_and_supports_retries(spark, target):
    state = BatchState(spark, str(target), READINGS)
    for batch_id in [0, 1, 1, 2, 3, 3]:
        state.save(
            batch_id,
            make_readings_df(spark, (batch_id, 0)).union(state.before(batch_id)),
        )
    assert_rows(state.before(4).select("id"), [(batch_id,) for batch_id in range(4)])
    assert len(list((target / "readings").iterdir())) == 2


def test_journal_reads_only_batches_overlapping_time_range(spark, target):
    journal = Journal(spark, str(target), READINGS, "taken_at")
    batches = [[], [(1, 0), (2, 1)], [(3, 5), (4, 7)], [], [(5, 2)], [(6, 5)]]
    entries = [
        journal.add(batch_id, make_readings_df(spark, *rows))
        for batch_id, rows in enumerate(batches)
    ]
    fifth_day = entries[2].first
    seventh_day = entries[2].last
    assert entries[0].first is None and journal.before(5, seventh_day + 1) is None
    history_df = journal.before(5, fifth_day, fifth_day)
    assert_rows(history_df.select("id"), [(3,)])
    assert not any("batch-000000001" in path for path in history_df.inputFiles())


def test_folder_topic_identifies_unpublished_messages(spark, source_of, target):
    messages_df = read_table(
        spark, source_of(crime_events=messages_at([0, 1, 2])), "crime_events"
    )
    topic = FolderTopic(spark, str(target))
    topic.publish(messages_df.filter("message_id < 2"))
    assert topic.publish(topic.unpublished(messages_df)).count() == 1
    assert_rows(topic.read(), messages_df.collect())


def test_kafka_url_is_parsed_into_connector_options(spark):
    # The hostnames are placeholders.
    kafka_url = (
        "kafka://one.test:9092,two.test:9092/crime_events?maxOffsetsPerTrigger=50"
    )
    assert open_topic(spark, kafka_url, start_at_latest=True).read_options == {
        "kafka.bootstrap.servers": "one.test:9092,two.test:9092",
        "subscribe": "crime_events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "50",
    }


def test_kafka_message_ids_are_unique_across_partitions(spark):
    rows = [
        (b"{}", 0, 1, timestamp_at(0)),
        (b"{}", 1, 1, timestamp_at(0)),
        ("é".encode(), 0, 2, timestamp_at(1)),
    ]
    schema = "value binary, partition int, offset long, timestamp timestamp"
    records_df = create_small_df(spark, rows, schema)
    expected = [
        (65_536, timestamp_at(0), "{}"),
        (65_537, timestamp_at(0), "{}"),
        (131_072, timestamp_at(1), "é"),
    ]
    assert_rows(from_kafka_records(records_df), expected)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))

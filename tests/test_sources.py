"""Tests for scratch folders, live tables and topics."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gameflow import schemas
from gameflow.operators import events, store, user_table
from gameflow.session import run_concurrently
from gameflow.sources import files, scratch, tables
from gameflow.sources.live_tables import AppendTable, KeyedTable
from gameflow.sources.topic import FolderTopic, KafkaTopic, open_topic
from tests import samples
from tests.support import assert_same_rows, make_df, settings, collect_tuples

SCHEMA = "key string, value int"


def test_staged_data_stays_in_shared_folder_until_scope_exits(spark):
    shared_dir = spark.conf.get(
        scratch.SHARED_FOLDER_SETTING, spark.sparkContext.getCheckpointDir()
    )
    outer_df = scratch.stage(spark.range(5))
    with scratch.scope(spark):
        scoped_file = (
            scratch.stage(spark.range(5)).inputFiles()[0].removeprefix("file://")
        )
        assert Path(scoped_file).is_relative_to(shared_dir.removeprefix("file:"))
    assert not Path(scoped_file).exists()
    assert outer_df.count() == 5


def test_concurrent_actions_share_scope_and_finish_before_error_is_raised(spark):
    folders = []

    def make_folder():
        folders.append(Path(scratch.new_folder(spark, "test").removeprefix("file:")))

    with pytest.raises(ZeroDivisionError), scratch.scope(spark):
        run_concurrently(spark, [lambda: 1 / 0, make_folder, make_folder])

    assert [folder.exists() for folder in folders] == [False, False]


def test_list_folder_handles_special_characters(spark, tmp_path):
    names = [" a", "a,b", "é=1", "{c}"]
    folder = tmp_path / "odd, folder"
    assert (
        files.list_folder(spark, str(folder))
        == files.list_folder(spark, str(tmp_path))
        == []
    )
    for name in names:
        (folder / name).mkdir(parents=True)
    assert files.list_folder(spark, str(folder)) == sorted(names)


def test_save_does_not_overwrite_existing_table(spark, tmp_path):
    saved = tables.save(spark.range(5), f"{tmp_path}/table")
    with pytest.raises(Exception, match="already exists"):
        tables.save(spark.range(1), f"{tmp_path}/table")
    assert saved.count() == 5


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    failing_batch = spark.range(0, 8, numPartitions=8).selectExpr(
        "'b' AS key", "int(IF(id = 7, raise_error('failed on purpose'), id)) AS value"
    )

    for _ in range(2):
        table.append(0, make_df(spark, [("a", 1)], SCHEMA), newest_micros=10)
    with pytest.raises(Exception, match="on purpose"):
        table.append(1, failing_batch)
    assert_same_rows(table.read(), [("a", 1)])
    table.append(1, make_df(spark, [("b", 2)], SCHEMA), newest_micros=20)

    assert_same_rows(table.read(since_micros=10), [("a", 1), ("b", 2)])
    assert_same_rows(table.read(since_micros=11), [("b", 2)])
    assert_same_rows(table.read(before=1), [("a", 1)])
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(0, failing_batch)


def test_keyed_table_can_be_read_as_of_any_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], merge_every=2)
    changes = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2}, ["b"]),
        ({"c": 3, None: 3}, ["c"]),
        ({"b": 4}, ["a"]),
    ]
    snapshots = [{}]
    for batch_id, (upserts, deleted_keys) in enumerate(changes):
        deletes = make_df(spark, [(key,) for key in deleted_keys], "key string")
        table.upsert(batch_id, make_df(spark, upserts.items(), SCHEMA), deletes)
        snapshots.append(
            {k: v for k, v in snapshots[-1].items() if k not in deleted_keys} | upserts
        )

    for batch_id, snapshot in enumerate(snapshots):
        assert_same_rows(table.read(before=batch_id), list(snapshot.items()))
    assert_same_rows(
        table.read(matching=make_df(spark, [("b",), ("b",)], "key string")), [("b", 4)]
    )


def test_key_lookup_skips_data_with_predicate_pushdown(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(spark, {"spark.sql.shuffle.partitions": 100, **no_coalesce_conf}):
        table.begin_with(
            spark.range(200_000).selectExpr("string(id) AS key", "int(id) AS value")
        )
    expected = [(str(i), i) for i in range(15)]

    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        actual = table.read(
            matching=make_df(spark, expected, "key string"), lasting=F.col("value") >= 0
        )
        assert sorted(actual.collect()) == sorted(expected)

    scan = actual._jdf.queryExecution().executedPlan().collectLeaves().head()
    pushed_filters = scan.metadata().apply("PushedFilters")
    assert (
        "In(_bucket" in pushed_filters
        and "GreaterThanOrEqual(value,0)" in pushed_filters
    )
    assert scan.metrics().apply("numOutputRows").value() < 200_000 / 5


def test_compaction_limits_folder_count_and_write_amplification(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    listings = []
    for batch_id in range(111):
        table.upsert(
            batch_id, spark.sql(f"SELECT 'key {batch_id % 25}' key, {batch_id} value")
        )
        listings.append({folder.name for folder in tmp_path.iterdir()})

    assert_same_rows(table.read(), [(f"key {i % 25}", i) for i in range(86, 111)])
    assert max(map(len, listings)) <= 30
    assert all("merged-0000000000-0000000009" in names for names in listings[10:100])
    assert spark.read.parquet(f"{tmp_path}/merged-0000000100-0000000109").count() == 10
    with pytest.raises(ValueError, match="has been merged"):
        table.read(before=55)


def test_compaction_deletes_only_folders_written_by_current_run(spark, tmp_path):
    previous_run, current_run = [
        AppendTable(spark, str(tmp_path), SCHEMA, merge_every=2) for _ in "ab"
    ]
    batch_ids = [0, 1, 2, 3, 5, 8, 9, 10]
    for batch_id in batch_ids:
        table = previous_run if batch_id < 2 else current_run
        table.append(
            batch_id, make_df(spark, [("a", batch_id)], SCHEMA), newest_micros=batch_id
        )

    assert_same_rows(current_run.read(), [("a", batch_id) for batch_id in batch_ids])
    assert_same_rows(current_run.read(before=10, since_micros=6), [("a", 8), ("a", 9)])
    assert sorted(
        int(path.name.split("_")[1]) for path in tmp_path.glob("batch-*")
    ) == [0, 1, 8, 9, 10]


def test_merge_events_is_idempotent_and_order_independent(spark, tmp_path):
    users = store.typed_users(
        make_df(spark, samples.generate_store_dump()[0], schemas.USER_RECORDS)
    )
    records = samples.topic(seed=4)

    def merge_batches(name, *batches):
        table = user_table.open_user_table(spark, f"{tmp_path}/{name}")
        for batch in batches:
            user_table.initialize(table, users)
            user_table.merge_events(table, make_df(spark, batch, schemas.TOPIC_RECORDS))
        return table.read()

    assert_same_rows(
        merge_batches("piecemeal", records[300:], records[:500]),
        merge_batches("at_once", records),
    )


def test_open_topic_accepts_kafka_url_or_folder_path():
    assert open_topic("kafka://a:9092,b:9092/play", 50) == KafkaTopic(
        "a:9092,b:9092", "play", 50
    )
    assert open_topic("kafka://a:9092") == KafkaTopic("a:9092", "events")
    assert open_topic("hdfs://names/topic", 3) == FolderTopic("hdfs://names/topic", 3)


@pytest.fixture
def broker(spark, monkeypatch):
    """Mock the Kafka connector and broker, which are unavailable in the test environment."""
    kafka_schema = """key binary, value binary, topic string, partition int, offset bigint,
                timestamp timestamp, timestampType int,
                headers array<struct<key: string, value: binary>>"""
    state = SimpleNamespace(
        calls=[], log=[(None, b"{}", "events", 2, 7, samples.at(1), 0, None)]
    )

    def fake_load(reader, **options):
        state.calls.append(options)
        return make_df(spark, state.log, kafka_schema)

    def fake_save(writer, **options):
        state.calls.append(options)
        for key, value, headers in collect_tuples(
            writer._df.select("key", "value", "headers")
        ):
            state.log.append(
                (key, value, "events", 0, len(state.log), samples.at(9e6), 1, headers)
            )

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    return state


def test_kafka_topic_maps_connector_options_and_columns(spark, broker):
    topic = open_topic("kafka://a:9092/events?kafka.security.protocol=SSL", 50)

    for read in (topic.read, topic.read_stream):
        assert_same_rows(read(spark), [samples.record(7, 1, b"{}", partition=2)])
    topic.publish(tables.empty(spark, schemas.TOPIC_RECORDS), "shop")

    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:9092",
        **topic.options,
    }
    source_options = common_options | {
        "subscribe": "events",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    source_options["minPartitions"] = spark.sparkContext.defaultParallelism
    sink_options = common_options | {"topic": "events", "mode": "append"}
    assert topic.options == {"kafka.security.protocol": "SSL"}
    assert broker.calls == [
        source_options,
        source_options | {"maxOffsetsPerTrigger": 50},
        sink_options,
    ]


def test_kafka_round_trip_preserves_record_timestamp(spark, broker):
    topic = KafkaTopic("a:9092")
    records = [samples.record(1, -0.000001, b"{}")]
    topic.publish(make_df(spark, records, schemas.TOPIC_RECORDS), "shop")
    assert_same_rows(topic.read(spark).filter("msg_partition = 0"), records)


def test_dump_of_growing_topic_stops_at_reported_end_offsets(spark, tmp_path):
    log_path = tmp_path / "log.json"
    log_path.write_text("[[0, 0], [1, 0]]")

    def read_to_latest_offsets(_):
        return [
            (*position, None, None, None, None, 0)
            for position in json.loads(log_path.read_text())
        ]

    source_rdd = spark.sparkContext.parallelize([0], 1).flatMap(read_to_latest_offsets)
    dumped = events.dump(source_rdd.toDF(schemas.TOPIC_RECORDS))
    log_path.write_text("[[0, 0], [1, 0], [2, 0], [0, 1]]")

    assert_same_rows(dumped.select("msg_offset", "end_offset"), [(0, 2), (1, 2)])

"""Tests for event table ingestion, catalog registration and maintenance."""

import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gameflow import schemas
from gameflow.operators import compaction, rewrites
from gameflow.operators.backfill import backfill, open_event_table
from gameflow.operators.event_tables import (
    ALL_TABLES,
    BUY_TABLE,
    GUILD_TABLE,
    TYPED_TABLES,
)
from gameflow.operators.events import read_typed_events
from gameflow.plans import ingest as jobs
from gameflow.plans.ingest_sql import TABLE_TOTALS_BY_DAY
from gameflow.sources import catalog, tables
from gameflow.sources.topic import FolderTopic
from gameflow.streaming import ingest, runner
from gameflow.streaming.progress import ProgressLog
from tests import samples
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    records,
    run_sql,
    collect_tuples,
    write_parquet_file,
)

RECORDS = samples.topic(seed=2)
SWORD = {"event_type": "buy_item", "item_type": "sword", "User-Agent": "client/1"}
IngestHarness = f"""
    SELECT table_name, sum(COLUMNS(['row_count', 'distinct_rows', 'raw_bytes']))::BIGINT
    FROM ({TABLE_TOTALS_BY_DAY}) GROUP BY table_name
"""


class Site:
    """Test harness that streams a file-based topic into event tables."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.output = str(base_dir / "tables")
        self.topic = FolderTopic.create(spark, str(base_dir / "topic"))
        self.checkpoints = str(base_dir / "checkpoints")

    def arrive(self, rows):
        write_parquet_file(
            f"{self.topic.path}/{rows[0].msg_offset}.parquet",
            rows,
            schemas.TOPIC_RECORDS,
        )

    def catch_up(self, *target_tables):
        paths = (self.output, self.checkpoints)
        ingest.run(
            self.spark, self.topic, *paths, target_tables, runner.AVAILABLE_NOW_TRIGGER
        )

    def read(self, table):
        return table.read(self.spark, self.output)


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path)


def test_tables_resume_independently_and_ingest_exactly_once(spark, site):
    site.arrive(RECORDS[:200])
    site.catch_up(*ALL_TABLES)
    site.arrive(RECORDS[200:400])
    site.catch_up(GUILD_TABLE)
    site.arrive(RECORDS[400:])
    site.catch_up(*ALL_TABLES)

    assert sum(site.read(table).count() for table in ALL_TABLES) == len(RECORDS)
    for table in ALL_TABLES:
        assert_same_rows(site.read(table), table.select(site.topic.read(spark)))


def test_output_files_have_declared_columns_and_snappy_compression(site):
    site.arrive(RECORDS)
    site.catch_up(*TYPED_TABLES)

    common_columns = "raw_event timestamp Accept Host User-Agent event_type "
    expected_columns = {
        "events_buy": common_columns
        + "username item_type Cookie item_quality user_info",
        "events_guild": common_columns + "username Cookie guild_name",
        "events_user": common_columns + "user_info Cookie",
    }
    for name, columns in expected_columns.items():
        parquet_file = pq.ParquetFile(
            next(site.folder.glob(f"tables/{name}/*.parquet"))
        )
        assert parquet_file.schema_arrow.names == columns.split()
        assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_running_stream_ingests_new_records(spark, site):
    query = ingest.start(
        spark, site.topic, BUY_TABLE, site.output, site.checkpoints, runner.every(0.2)
    )
    try:
        for offset in (1, 2):
            purchase = samples.record(offset, 0, SWORD)
            site.topic.publish(
                make_df(spark, [purchase], schemas.TOPIC_RECORDS), "shop", offset
            )
            runner.await_caught_up(query)
            assert site.read(BUY_TABLE).count() == offset
        assert query.isActive
    finally:
        query.stop()


def test_sql_and_progress_log_reflect_new_micro_batches(spark, site):
    count_sql = "SELECT count(*) FROM events_buy"
    progress = ProgressLog(spark, str(site.folder / "progress"))
    stream_args = (site.topic, site.output, site.checkpoints)
    with ingest.running(spark, *stream_args, [BUY_TABLE], runner.every(0.1)) as queries:
        for offset in (1, 2):
            purchase = samples.record(offset, 0, SWORD)
            site.topic.publish(
                make_df(spark, [purchase], schemas.TOPIC_RECORDS), "shop", offset
            )
            runner.await_caught_up(queries["events_buy"])
            if offset == 1:
                BUY_TABLE.register(spark, site.output)
            progress.poll(queries)

            assert collect_tuples(catalog.sql(spark, count_sql)) == [(offset,)]
            assert progress.read().count() == offset


def test_streams_resume_on_rewritten_tables_without_loss_or_duplicates(spark, site):
    original_dir = site.output
    wide_dir = str(site.folder / "wide")
    erased_dir = str(site.folder / "erased")
    ann, tester = [
        make_df(spark, [(name,)], "username string") for name in ("ann", "tester")
    ]
    sessions = tables.empty(spark, schemas.SESSION_RECORDS)
    for batch in (RECORDS[:200], RECORDS[200:400]):
        site.arrive(batch)
        site.catch_up(BUY_TABLE)
    # Simulate a crash after the last batch is written but before its checkpoint is committed.
    for name in ("1", ".1.crc"):
        (site.folder / "checkpoints/events_buy/commits" / name).unlink()

    for _ in range(2):
        rewrites.widen(spark, original_dir, wide_dir, [BUY_TABLE])
        rewrites.erase(ann, sessions, wide_dir, erased_dir, [BUY_TABLE])
    site.output = erased_dir
    site.arrive(RECORDS[400:])
    site.catch_up(BUY_TABLE)

    before_df, after_df = [
        BUY_TABLE.wide().select(make_df(spark, batch, schemas.TOPIC_RECORDS))
        for batch in (RECORDS[:400], RECORDS[400:])
    ]
    assert before_df.filter("username = 'ann'").count() > 0
    assert_same_rows(
        site.read(BUY_TABLE.wide()),
        after_df.union(before_df.filter("NOT username <=> 'ann'")),
    )
    with pytest.raises(FileExistsError, match="some of these players"):
        rewrites.erase(tester, sessions, wide_dir, erased_dir, [BUY_TABLE])
    with pytest.raises(FileExistsError, match="another table"):
        rewrites.widen(spark, wide_dir, original_dir, [BUY_TABLE])


def test_stream_rejects_stale_table_copy(spark, site):
    for offset in (1, 2):
        site.arrive([samples.record(offset, 0, SWORD)])
        site.catch_up(BUY_TABLE)
        rewrites.widen(spark, site.output, str(site.folder / "wide"), [BUY_TABLE])
    site.output = str(site.folder / "wide")
    site.arrive([samples.record(3, 0, SWORD)])

    with pytest.raises(Exception, match="lacks batches"):
        site.catch_up(BUY_TABLE)


def test_sql_reads_only_committed_batches_and_pushes_down_filters(spark, site):
    site.arrive([samples.record(1, 0, SWORD)])
    site.catch_up(BUY_TABLE)
    committed_file = next(site.folder.glob("tables/events_buy/*.parquet"))
    shutil.copy(
        committed_file, committed_file.with_name("part-of-an-unfinished-batch.parquet")
    )

    for _ in range(2):
        BUY_TABLE.register(spark, site.output)
    swords = spark.sql("SELECT user_agent FROM events_buy WHERE item_type = 'sword'")

    assert site.read(BUY_TABLE).count() == 1
    assert_same_rows(swords, [("client/1",)])
    assert "EqualTo(item_type,sword)" in get_physical_plan(swords)
    assert "raw_event" not in get_physical_plan(swords)
    assert "events_buy" in catalog.list_registered_tables(spark)


def test_register_does_not_drop_managed_table(spark, site):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="managed"):
        catalog.register(spark, "precious", site.output, BUY_TABLE.schema)
    assert spark.table("precious").count() == 3


def test_restart_preserves_table_totals(spark, mixed_dir):
    report = jobs.restart_event_streams(spark, mixed_dir).toArrow()

    assert_same_rows(report.select(range(4)), run_sql(IngestHarness, mixed_dir))
    for table_stats in records(report):
        assert 0 < table_stats["rows_at_stop"] < table_stats["row_count"]
        assert table_stats["rows_added_last"] == 0


def test_progress_accounts_for_every_record(spark, mixed_dir, tmp_path):
    row_counts = {
        name: count
        for name, count, *_ in collect_tuples(run_sql(IngestHarness, mixed_dir))
    }
    input_count = tables.topic_records(spark, mixed_dir).count()

    report = jobs.stream_ingest_progress(spark, mixed_dir, str(tmp_path))

    expected = [
        (name, input_count, count, input_count - count, 3)
        for name, count in row_counts.items()
    ]
    assert_same_rows(report.drop("duration_ms"), expected)
    logged_batches = records(spark.read.parquet(f"{tmp_path}/progress/batch-*"))
    assert Counter(batch["table_name"] for batch in logged_batches) == dict.fromkeys(
        row_counts, 3
    )
    for batch in logged_batches:
        assert batch["table_name"] in batch["sink"]
        assert batch["end_offset"] and batch["duration_ms"] > 0


def test_compaction_writes_one_file_per_small_partition(spark, mixed_dir):
    expected_sql = f"""
        SELECT * EXCLUDE (table_name), 1 FROM ({TABLE_TOTALS_BY_DAY})
        WHERE table_name = 'events_buy'
    """
    assert_same_rows(
        jobs.compact_buy_table(spark, mixed_dir), run_sql(expected_sql, mixed_dir)
    )


def test_compaction_splits_large_partitions_and_skips_unchanged_ones(spark, site):
    target_dir = str(site.folder / "by_day")

    def compact():
        return compaction.compact(
            spark, BUY_TABLE, site.output, target_dir, file_bytes=10_000
        )

    site.arrive(
        [*RECORDS, *[samples.record(offset, -1, SWORD) for offset in range(400)]]
    )
    site.catch_up(BUY_TABLE)
    assert len(compact()) > 3
    assert compact() == []
    site.arrive([samples.record(400, 5, SWORD)])
    site.catch_up(BUY_TABLE)
    assert compact() == ["2025-03-29"]

    compacted = compaction.read_compacted(spark, BUY_TABLE, target_dir)
    assert_same_rows(compacted.drop("event_date", "file_name"), site.read(BUY_TABLE))
    file_stats = records(
        compacted.filter("event_date = '2025-03-28'").groupBy("file_name").count()
    )
    assert len(file_stats) == 3 and min(file["count"] for file in file_stats) > 80


def test_backfill_inserts_missing_events_idempotently(spark, tmp_path):
    topic = make_df(spark, RECORDS, schemas.TOPIC_RECORDS)
    table = open_event_table(spark, str(tmp_path))
    backfill(table, make_df(spark, RECORDS[300:], schemas.TOPIC_RECORDS))
    count_before = table.read().count()

    first_run = records(backfill(table, topic))
    second_run = records(backfill(table, topic))

    event_filter = "event_type IN ('buy_item', 'join_guild', 'signup', 'login')"
    assert_same_rows(table.read(), read_typed_events(topic).filter(event_filter))
    assert sum(row["rows_before"] for row in first_run) == count_before
    assert (
        sum(row["rows_added"] for row in first_run)
        == table.read().count() - count_before
        > 0
    )
    assert sum(row["rows_added"] for row in second_run) == 0

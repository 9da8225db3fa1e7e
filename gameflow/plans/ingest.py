"""Jobs that populate, register and maintain the event tables."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow.functions.clock import timestamp_literal
from gameflow.operators import compaction, rewrites
from gameflow.operators.event_tables import (
    ALL_TABLES,
    BUY_TABLE,
    GUILD_TABLE,
    TYPED_TABLES,
    USER_TABLE,
    StreamedTable,
    flatten_events,
    compute_row_stats,
)
from gameflow.operators.joins import salted_join
from gameflow.plans.defaults import resolve_output_folder
from gameflow.sources import catalog, scratch, tables
from gameflow.sources.topic import FolderTopic, Topic
from gameflow.streaming import ingest, playback
from gameflow.streaming.progress import ProgressLog
from gameflow.streaming.runner import AVAILABLE_NOW_TRIGGER, await_caught_up, every

_STAGE_BORDERS = (datetime(2025, 3, 17, tzinfo=UTC), datetime(2025, 3, 31, tzinfo=UTC))
_MIGRATION_TIME = datetime(2025, 3, 24, 12, tzinfo=UTC)

_TABLE_STATE = """
    SELECT :stage AS stage, '{table}' AS table_name, count(*) AS row_count,
           count_if({item} = 'sword') AS sword_count,
           max(timestamp(`timestamp` || 'Z')) AS latest_ts
    FROM {table}
"""
_WIDENED_ROWS = """
    SELECT 'events_buy' AS table_name, `timestamp`, event_type, cookie,
           sha2(raw_event, 256) AS raw_sha256, array_join(inventory, ',') AS inventory,
           string(NULL) AS return_code, string(NULL) AS info_guild
    FROM events_buy
    UNION ALL
    SELECT 'events_user', `timestamp`, event_type, cookie, sha2(raw_event, 256), NULL,
           return_code, user_info.guild
    FROM events_user
"""


def stream_buy_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic's purchases into the table ``events_buy``, and return that table."""
    output = _ingest_capture(spark, data_dir, output, [BUY_TABLE])
    return flatten_events(BUY_TABLE.read(spark, output))


def stream_guild_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic's guild joins into the table ``events_guild``, and return that table."""
    output = _ingest_capture(spark, data_dir, output, [GUILD_TABLE])
    return flatten_events(GUILD_TABLE.read(spark, output))


def stream_user_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic's signups and logins into ``events_user``, and return that table."""
    output = _ingest_capture(spark, data_dir, output, [USER_TABLE])
    return flatten_events(USER_TABLE.read(spark, output))


def stream_all_event_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic into the typed and quarantine tables, and return daily totals per table."""
    return _daily_totals(
        spark, _ingest_capture(spark, data_dir, output, ALL_TABLES), ALL_TABLES
    )


def sword_purchase_count(
    spark: SparkSession, data_dir: str, output: str | None = None, item: str = "sword"
) -> DataFrame:
    """Stream the purchases, register their table, and count one item's purchases in SQL."""
    BUY_TABLE.register(spark, _ingest_capture(spark, data_dir, output, [BUY_TABLE]))
    query = "SELECT count(*) AS sword_count FROM events_buy WHERE item_type = :item"
    return catalog.sql(spark, query, {"item": item})


def register_event_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Populate and register the typed tables, and return their column metadata from the catalog."""
    output = _ingest_capture(spark, data_dir, output, TYPED_TABLES)
    for table in TYPED_TABLES:
        table.register(spark, output)
    written_names = {table.name for table in TYPED_TABLES}
    registered = [
        name for name in catalog.list_registered_tables(spark) if name in written_names
    ]
    return reduce(
        DataFrame.union, [catalog.describe_table(spark, name) for name in registered]
    )


def query_live_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    borders: Sequence[datetime] = _STAGE_BORDERS,
) -> DataFrame:
    """Register the tables once, and run the same query after each stage of a running ingest."""
    output = resolve_output_folder(spark, output)
    topic = FolderTopic.create(spark, f"{output}/inbox")
    query = " UNION ALL ".join(
        _TABLE_STATE.format(
            table=table.name, item="item_type" if table is BUY_TABLE else "NULL"
        )
        for table in TYPED_TABLES
    )
    results = []
    paths = (output, f"{output}/checkpoints")
    with ingest.running(spark, topic, *paths, TYPED_TABLES, every(0.1)) as streams:
        for stage_index in _deliver_at_boundaries(spark, data_dir, topic, borders):
            for stream in streams.values():
                await_caught_up(stream)
            for table in () if stage_index else TYPED_TABLES:
                table.register(spark, output)
            result = catalog.sql(spark, query, {"stage": stage_index + 1})
            results.append(scratch.stage(result))
    return reduce(DataFrame.union, results)


def migrate_event_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = _MIGRATION_TIME,
) -> DataFrame:
    """Stream until ``as_of``, backfill new columns from the raw events, then resume streaming."""
    output = resolve_output_folder(spark, output)
    topic = FolderTopic(f"{output}/inbox")
    target_tables = (BUY_TABLE, USER_TABLE)
    narrow_folder = f"{output}/narrow"
    checkpoints = f"{output}/checkpoints"
    for is_after_cutoff in _deliver_at_boundaries(spark, data_dir, topic, [as_of]):
        if is_after_cutoff:
            rewrites.widen(spark, narrow_folder, output, target_tables)
        folder = output if is_after_cutoff else narrow_folder
        ingest.run(
            spark, topic, folder, checkpoints, target_tables, AVAILABLE_NOW_TRIGGER
        )
    for table in target_tables:
        table.register(spark, output)
    return catalog.sql(spark, _WIDENED_ROWS)


def erase_deleted_players(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    players: DataFrame | None = None,
) -> DataFrame:
    """Populate the typed tables, erase ``players`` from them, and count the erased rows per day.

    ``players`` defaults to those who have a session in the store dump but no user record.
    """
    output, sessions = resolve_output_folder(spark, output), tables.session_records(
        spark, data_dir
    )
    if players is None:
        users = tables.user_records(spark, data_dir)
        players = salted_join(sessions, users, "username", how="left_anti")

    def ingest_and_erase() -> DataFrame:
        # Ingest into a scratch folder so that no copy of the erased players' rows is left behind.
        staging_folder = scratch.new_folder(spark, "unerased")
        topic = tables.captured_topic(data_dir)
        ingest.run(
            spark,
            topic,
            staging_folder,
            f"{output}/checkpoints",
            TYPED_TABLES,
            AVAILABLE_NOW_TRIGGER,
        )
        rewrites.erase(players, sessions, staging_folder, output)
        return _daily_totals(spark, staging_folder, TYPED_TABLES)

    keys = ["table_name", "event_date"]
    before = scratch.stage_result(spark, ingest_and_erase).selectExpr(
        *keys, "row_count rows_before"
    )
    joined = before.join(
        _daily_totals(spark, output, TYPED_TABLES), keys, "left"
    ).fillna(0)
    erased = "rows_before - row_count AS rows_erased"
    return joined.selectExpr(
        *keys, "rows_before", erased, "row_count AS rows_after", "raw_bytes"
    )


def restart_event_streams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate an outage: stop the streams halfway, resume them, then restart with no new data."""
    output = resolve_output_folder(spark, output)
    topic = FolderTopic(f"{output}/inbox")

    def ingest_and_snapshot() -> dict[str, DataFrame]:
        # Each DataFrame is a snapshot: its file listing is fixed when the table is opened.
        _ingest_available(spark, topic, output, TYPED_TABLES)
        return {table.name: table.read(spark, output) for table in TYPED_TABLES}

    at_stop, resumed = [
        ingest_and_snapshot() for _ in _deliver_in_batches(spark, data_dir, topic, 2)
    ]
    return _union_tables(
        (
            name,
            compute_row_stats(final_snapshot).withColumns(
                {
                    "rows_at_stop": _row_count(at_stop[name]),
                    "rows_added_last": F.col("row_count") - _row_count(resumed[name]),
                }
            ),
        )
        for name, final_snapshot in ingest_and_snapshot().items()
    )


def stream_ingest_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log each micro-batch of the typed streams, and count the input, output and skipped rows."""
    output = resolve_output_folder(spark, output)
    topic = FolderTopic(f"{output}/inbox")
    progress = ProgressLog(spark, f"{output}/progress")
    for _ in _deliver_in_batches(spark, data_dir, topic):
        _ingest_available(spark, topic, output, TYPED_TABLES, progress)
    input_metrics = (
        progress.read()
        .filter("input_rows > 0")
        .groupBy("table_name")
        .agg(
            F.expr("sum(input_rows) AS input_rows"),
            F.expr("count(*) AS batches"),
            F.expr("sum(duration_ms) AS duration_ms"),
        )
    )
    output_counts = _union_tables(
        (table.name, table.read(spark, output).selectExpr("count(*) AS output_rows"))
        for table in TYPED_TABLES
    )
    return (
        output_counts.join(input_metrics, "table_name", "left")
        .fillna(0)
        .withColumn("skipped_rows", F.expr("input_rows - output_rows"))
        .select(
            "table_name",
            "input_rows",
            "output_rows",
            "skipped_rows",
            "batches",
            "duration_ms",
        )
    )


def compact_buy_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Stream purchases in several batches, compact the files by day, and return daily totals."""
    output = resolve_output_folder(spark, output)
    topic = FolderTopic(f"{output}/inbox")
    for _ in _deliver_in_batches(spark, data_dir, topic):
        _ingest_available(spark, topic, output, [BUY_TABLE])
    target = f"{output}/{BUY_TABLE.name}_by_day"
    compaction.compact(spark, BUY_TABLE, output, target, file_bytes)
    compacted = compaction.read_compacted(spark, BUY_TABLE, target)
    file_count = F.count_distinct("file_name").alias("file_count")
    file_counts = compacted.groupBy("event_date").agg(file_count)
    return compute_row_stats(compacted, "event_date").join(file_counts, "event_date")


def _ingest_capture(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    wanted: Sequence[StreamedTable],
) -> str:
    output = resolve_output_folder(spark, output)
    _ingest_available(spark, tables.captured_topic(data_dir), output, wanted)
    return output


def _ingest_available(
    spark: SparkSession,
    topic: Topic,
    output: str,
    wanted: Sequence[StreamedTable],
    progress: ProgressLog | None = None,
) -> None:
    ingest.run(
        spark,
        topic,
        output,
        f"{output}/checkpoints",
        wanted,
        AVAILABLE_NOW_TRIGGER,
        progress,
    )


def _deliver_in_batches(
    spark: SparkSession,
    data_dir: str,
    topic: FolderTopic,
    count: int = playback.DEFAULT_NUM_BATCHES,
) -> Iterable[int]:
    records = tables.topic_records(spark, data_dir)
    return playback.deliver_in_batches(records, F.col("msg_offset"), topic.path, count)


def _deliver_at_boundaries(
    spark: SparkSession, data_dir: str, topic: FolderTopic, borders: Sequence[datetime]
) -> Iterable[int]:
    predicates = [
        F.col("msg_ts") >= timestamp_literal(boundary) for boundary in borders
    ]
    return playback.deliver_at_boundaries(
        tables.topic_records(spark, data_dir), predicates, topic.path
    )


def _daily_totals(
    spark: SparkSession, folder: str, wanted: Sequence[StreamedTable]
) -> DataFrame:
    return (
        _union_tables(
            (table.name, table.record_sizes(spark, folder)) for table in wanted
        )
        .groupBy("table_name", "event_date")
        .agg(F.expr("count(*) AS row_count"), F.expr("sum(value_bytes) AS raw_bytes"))
    )


def _row_count(df: DataFrame) -> Column:
    return df.groupBy().count().scalar()


def _union_tables(named_dfs: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    labelled = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in named_dfs
    ]
    return reduce(DataFrame.unionByName, labelled)

"""Compact a streamed event table's small files into larger files partitioned by date.

Output is written to ``event_date=<day>/version=<n>``, and readers use each partition's latest
version. The source table is never modified, so its stream can keep running or resume at any time.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gameflow.functions.text import map_lookup
from gameflow.operators.event_tables import EventTable
from gameflow.sources import batch_folders, files, tables

# Measured in bytes of raw event text; the Parquet output is about a tenth of this size.
TARGET_FILE_BYTES = 1 << 30


def compact(
    spark: SparkSession,
    table: EventTable,
    source_dir: str,
    target_dir: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact ``table`` from ``source_dir`` into ``target_dir`` and return the dates written.

    Only partitions with new rows are rewritten. They are published after their row counts and
    checksums have been validated against the source.
    """
    source = table.read(spark, source_dir).selectExpr(
        "*",
        "CAST(`timestamp` AS date) AS event_date",
        "xxhash64(_metadata.file_name, _metadata.row_index) AS _spread",
    )
    if _get_current_versions(spark, target_dir):
        compacted_counts = (
            read_compacted(spark, table, target_dir).groupBy("event_date").count()
        )
        changed_days = source.groupBy("event_date").count().exceptAll(compacted_counts)
        source = source.filter(
            F.col("event_date").isin([day for day, _ in changed_days.collect()])
        )
    daily_stats = _compute_daily_stats(source, table)
    if not daily_stats:
        return []

    pending_path = batch_folders.new_pending_path(target_dir)
    repartitioned = _repartition_by_output_file(source, daily_stats, file_bytes).drop(
        "_spread"
    )
    repartitioned.sortWithinPartitions("event_date", "timestamp").write.parquet(
        pending_path, partitionBy="event_date"
    )
    if (
        _compute_daily_stats(
            spark.read.schema(_compacted_schema(table)).parquet(pending_path), table
        )
        != daily_stats
    ):
        raise RuntimeError(
            f"the rows in {pending_path} differ from those of {table.name}"
        )
    versions = _get_current_versions(spark, target_dir)
    for day in daily_stats:
        files.make_folder(spark, f"{target_dir}/event_date={day}")
        version_path = (
            f"{target_dir}/event_date={day}/version={versions.get(day, 0) + 1}"
        )
        files.rename(spark, f"{pending_path}/event_date={day}", version_path)
    return list(daily_stats)


def read_compacted(
    spark: SparkSession, table: EventTable, target_dir: str
) -> DataFrame:
    """Read the latest version of each compacted partition, with ``event_date`` and ``file_name``."""
    versions = _get_current_versions(spark, target_dir)
    if not versions:
        return tables.empty(spark, f"{_compacted_schema(table)}, file_name string")
    paths = [
        f"{target_dir}/event_date={day}/version={version}"
        for day, version in versions.items()
    ]
    df = (
        spark.read.schema(_compacted_schema(table))
        .option("basePath", target_dir)
        .parquet(*paths)
    )
    return df.select(*table.schema.names, "event_date", "_metadata.file_name")


def _compacted_schema(table: EventTable) -> str:
    return f"{table.schema.toDDL()}, event_date date"


def _get_current_versions(spark: SparkSession, target_dir: str) -> dict[str, int]:
    def list_partition_values(path: str, column: str) -> list[str]:
        name_parts = [name.partition("=") for name in files.list_folder(spark, path)]
        return [value for key, _, value in name_parts if key == column]

    days = list_partition_values(target_dir, "event_date")
    versions_by_day = {
        day: list_partition_values(f"{target_dir}/event_date={day}", "version")
        for day in days
    }
    return {
        day: max(map(int, versions))
        for day, versions in versions_by_day.items()
        if versions
    }


def _compute_daily_stats(df: DataFrame, table: EventTable) -> dict[str, Row]:
    """Compute the row count, raw byte size and an order-independent checksum for each day."""
    stats = df.groupBy(F.expr("string(event_date) AS day")).agg(
        F.expr("count(*) AS row_count"),
        F.expr("sum(octet_length(raw_event)) AS raw_bytes"),
        F.sum(F.xxhash64(*table.schema.names).cast("decimal(28, 0)")).alias("checksum"),
    )
    return {row.day: row for row in sorted(stats.collect())}


def _repartition_by_output_file(
    df: DataFrame, daily_stats: Mapping[str, Row], file_bytes: int
) -> DataFrame:
    file_counts = {
        day: max(1, math.ceil(row.raw_bytes / file_bytes))
        for day, row in daily_stats.items()
    }
    start_ids = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    day = F.expr("string(event_date)")
    partition_id = map_lookup(day, start_ids) + F.pmod(
        "_spread", map_lookup(day, file_counts)
    )
    return df.repartitionById(sum(file_counts.values()), partition_id.cast("int"))

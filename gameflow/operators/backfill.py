"""Backfill an event table with historical events missed by a stream that started late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow import game, schemas
from gameflow.functions.clock import utc_date
from gameflow.operators.events import read_typed_events
from gameflow.operators.joins import split_by_candidate_keys
from gameflow.sources import scratch, tables
from gameflow.sources.live_tables import AppendTable


def open_event_table(spark: SparkSession, path: str) -> AppendTable:
    """Open a new or existing table of typed purchases, joins, signups and logins at ``path``."""
    schema = read_typed_events(tables.empty(spark, schemas.TOPIC_RECORDS)).schema
    return AppendTable(spark, path, schema.toDDL())


def backfill(table: AppendTable, records: DataFrame) -> DataFrame:
    """Append the events missing from ``table`` and report row count changes by date and type.

    The append is atomic and idempotent: an interrupted run leaves the table unchanged, and a rerun
    adds nothing. Missing events are identified by partition and offset alone, so only candidate
    records are parsed and shuffled.
    """
    existing = table.read()
    join_keys = ["msg_partition", "msg_offset"]
    is_supported_type = F.col("event_type").isin(
        *game.PLAY_ACTIONS, *game.ACCOUNT_ACTIONS
    )
    with scratch.scope(table.spark):
        missing_keys = scratch.stage(
            records.select(join_keys).join(existing, join_keys, "left_anti")
        )
        candidates, _ = split_by_candidate_keys(records, missing_keys, *join_keys)
        missing_events = (
            read_typed_events(candidates)
            .filter(is_supported_type)
            .join(missing_keys.distinct(), join_keys)
        )
        appended = table.append(table.next_batch_id(), missing_events)
    return (
        existing.selectExpr("msg_ts", "event_type", "false AS is_new")
        .unionByName(appended.selectExpr("msg_ts", "event_type", "true AS is_new"))
        .groupBy(utc_date("msg_ts").alias("event_date"), "event_type")
        .agg(
            F.expr("count_if(NOT is_new) AS rows_before"),
            F.expr("count_if(is_new) AS rows_added"),
            F.expr("count(*) AS rows_after"),
        )
    )

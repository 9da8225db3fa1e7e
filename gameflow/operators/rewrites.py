"""Rewrite the streaming event tables to widen their schema or erase players' data.

Spark's file sink tracks its files in a metadata log, so a table can't be modified in place. Instead
it is copied to a new directory as a single batch that reuses its latest batch id. Stop the streams,
run the rewrite, then restart them on the new directory to resume from their existing checkpoints.
Each copy is committed atomically, so an interrupted or repeated rewrite produces the same tables.
The source directory is never modified, and the caller is responsible for deleting it.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow.functions.http import extract_session_id
from gameflow.operators.event_tables import NARROW, TYPED_TABLES, WIDE, EventTable
from gameflow.operators.joins import salted_join, split_by_candidate_keys
from gameflow.session import run_concurrently
from gameflow.sources import batch_folders, files, scratch


def widen(
    spark: SparkSession,
    source: str,
    target: str,
    tables: Sequence[EventTable] = TYPED_TABLES,
) -> None:
    """Copy ``tables`` in their wide layout, backfilling the new fields from ``raw_event``."""

    def widen_table(table: EventTable) -> None:
        _rewrite_table(spark, table, source, target, table.wide().reread, WIDE)

    run_concurrently(spark, [partial(widen_table, table) for table in tables])


def erase(
    players: DataFrame,
    sessions: DataFrame,
    source: str,
    target: str,
    tables: Sequence[EventTable] = TYPED_TABLES,
) -> None:
    """Copy ``tables``, excluding the events of each ``username`` in ``players``.

    Rows are matched to players by username. A row without one is matched by looking up its cookie's
    session id in ``sessions``. Only candidates for deletion are shuffled.
    """
    spark = players.sparkSession
    usernames = players.select("username").dropna()

    def erase_from_table(table: EventTable) -> None:
        layout = table.rewritten_as(spark, source) or NARROW
        _rewrite_table(
            spark, table, source, target, partial(_exclude_players, player_keys), layout
        )
        candidates, _ = split_by_candidate_keys(
            _with_player_key(table.read(spark, target)), player_keys, "trace"
        )
        if not salted_join(candidates, player_keys, "trace", how="left_semi").isEmpty():
            raise FileExistsError(
                f"{target} already has a {table.name} with some of these players"
            )

    with scratch.scope(spark):
        player_sessions = salted_join(sessions, usernames, "username", how="left_semi")
        username_keys = usernames.selectExpr("'name ' || username AS trace")
        session_keys = player_sessions.selectExpr("'session ' || session_id")
        player_keys = scratch.stage(username_keys.union(session_keys).distinct())
        run_concurrently(spark, [partial(erase_from_table, table) for table in tables])


def _with_player_key(stored: DataFrame) -> DataFrame:
    """Add ``trace``, a player join key built from the username, falling back to the session id."""
    username = F.col("username") if "username" in stored.columns else F.lit(None)
    session_key = F.concat(F.lit("session "), extract_session_id("Cookie"))
    return stored.withColumn(
        "trace", F.coalesce(F.concat(F.lit("name "), username), session_key)
    )


def _exclude_players(traces: DataFrame, stored: DataFrame) -> DataFrame:
    candidates, unmatched = split_by_candidate_keys(
        _with_player_key(stored), traces, "trace"
    )
    return unmatched.unionByName(
        salted_join(candidates, traces, "trace", how="left_anti")
    ).drop("trace")


def _rewrite_table(
    spark: SparkSession,
    table: EventTable,
    source: str,
    target: str,
    transform: Callable[[DataFrame], DataFrame],
    layout: str,
) -> None:
    source_path = f"{source}/{table.name}"
    target_path = f"{target}/{table.name}"
    if table.rewritten_as(spark, target) == layout:
        return
    if _list_batch_ids(spark, target_path):
        raise FileExistsError(f"{target_path} holds another table")
    df = table.as_stored(spark, source).read(spark, source)
    batch_folders.commit(
        transform(df),
        target_path,
        max(_list_batch_ids(spark, source_path), default=-1),
        layout,
    )


def _list_batch_ids(spark: SparkSession, path: str) -> list[int]:
    log_file_stems = [
        name.partition(".")[0]
        for name in files.list_folder(spark, f"{path}/_spark_metadata")
    ]
    folder_batch_ids = [folder.batch_id for folder in batch_folders.listed(spark, path)]
    return [*map(int, filter(str.isdigit, log_file_stems)), *folder_batch_ids]

"""Validate a game's requests, publish its events, stream them into tables and analyse them.

A topic is kafka://host:port[,...]/name[?option=value&...], or a folder of its records in Parquet.
"""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gameflow import game, schemas
from gameflow.operators import (
    backfill,
    compaction,
    events,
    publishing,
    rewrites,
    store_recovery,
)
from gameflow.operators.event_tables import ALL_TABLES, TYPED_TABLES, EventTable
from gameflow.operators.expiry import IdleTimeoutRule
from gameflow.operators.replay import replay
from gameflow.operators.routing import route
from gameflow.operators.store import Store, status_report
from gameflow.plans.registry import JOBS
from gameflow.session import build_session
from gameflow.sources import catalog, files, scratch
from gameflow.sources.topic import open_topic, stream_folder
from gameflow.streaming import ingest, live_reports, runner
from gameflow.streaming.live_game import LiveGame, LiveStore
from gameflow.streaming.progress import ProgressLog

_TABLES = {table.name: table for table in ALL_TABLES}
_LIVE_REPORTS = {
    "hourly-purchases": live_reports.HourlyPurchases,
    "unique-events": live_reports.DeduplicatedEvents,
    "guild-roster": live_reports.GuildRoster,
    "play-sessions": live_reports.PlaySessions,
    "joins-then-purchases": live_reports.PurchasesAfterJoins,
    "attributed-logins": live_reports.AttributedLogins,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list_jobs_command(options: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run_job_command(options: Namespace) -> None:
    """Run a built-in job on a folder of raw tables."""
    job = JOBS[options.job]
    kwargs = {
        name: value for name in ("output", "as_of") if (value := getattr(options, name))
    }
    for name in kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no --{name.replace('_', '-')}")
    _save_or_show(job(build_session(options.job), options.data_dir, **kwargs), options)


def _ingest_command(options: Namespace) -> None:
    """Stream a topic into the event tables."""
    spark = build_session("gameflow-ingest")
    topic = open_topic(options.source, options.batch_limit)
    tables = [_TABLES[name] for name in dict.fromkeys(options.table or _TABLES)]
    progress = ProgressLog(spark, options.progress) if options.progress else None
    trigger = _get_trigger(options)
    ingest.run(
        spark, topic, options.output, options.checkpoint, tables, trigger, progress
    )


def _sql(options: Namespace) -> None:
    """Register the event tables in a folder and run SQL over them."""
    spark = build_session("gameflow-sql")
    for table in _find_typed_tables(spark, options.tables):
        table.register(spark, options.tables)
    _save_or_show(catalog.sql(spark, options.statement), options)


def _dump_command(options: Namespace) -> None:
    """Dump a topic as text, from the earliest to the latest offset."""
    _save_or_show(
        events.dump(open_topic(options.source).read(build_session("gameflow-dump"))),
        options,
    )


def _replay(options: Namespace) -> None:
    """Validate a request log, and write its outcomes, users, sessions and items."""
    spark = build_session("gameflow-replay")
    routed = route(spark.read.schema(schemas.API_REQUESTS).parquet(options.source))
    initial_store = (
        Store.load(spark, options.resume_from) if options.resume_from else None
    )
    extra_cols = publishing.SENT_COLUMNS if options.publish_to else ()
    with scratch.scope(spark):
        result = replay(
            routed, _catalog(spark, options), initial_store, _rule(options), extra_cols
        )
        saved = result.save(options.output)
        if options.publish_to:
            records = publishing.build_event_records(
                saved.requests, saved, is_stored=True
            )
            open_topic(options.publish_to).publish(
                records, files.qualify_path(spark, options.output)
            )


def _validate_command(options: Namespace) -> None:
    """Validate a stream of request files, updating the outcomes and the store."""
    spark = build_session("gameflow-validate")
    topic = open_topic(options.publish_to) if options.publish_to else None
    catalog = _catalog(spark, options)
    job = LiveGame(
        spark, options.output, catalog, topic, options.as_arrived, _rule(options)
    )
    if options.resume_from:
        job.store.begin_with(Store.load(spark, options.resume_from))
    source = stream_folder(
        spark, options.source, schemas.API_REQUESTS, options.batch_limit
    )
    job.start(source, options.checkpoint, _get_trigger(options)).awaitTermination()


def _status_command(options: Namespace) -> None:
    """Report the users and the active and inactive sessions of a replayed or live game."""
    spark = build_session("gameflow-status")
    game_dir = options.game
    store = (
        LiveStore(spark, game_dir).read()
        if options.live
        else Store.load(spark, game_dir)
    )
    as_of = options.as_of or datetime.now(UTC)
    _save_or_show(
        status_report(store.users_with_inventories(), store.sessions, as_of), options
    )


def _follow_command(options: Namespace) -> None:
    """Run a streaming report on a topic."""
    spark = build_session(f"gameflow-{options.report}")
    report_cls = _LIVE_REPORTS[options.report]
    inputs = []
    if report_cls is live_reports.AttributedLogins:
        if not options.sessions:
            raise SystemExit(f"{options.report} needs --sessions")
        inputs.append(
            spark.read.schema(schemas.SESSION_RECORDS).parquet(options.sessions)
        )
    source = open_topic(options.source, options.batch_limit).read_stream(spark)
    job = report_cls(spark, options.output, *inputs)
    job.start(source, options.checkpoint, _get_trigger(options)).awaitTermination()


def _compact_command(options: Namespace) -> None:
    """Refresh a compacted, day-partitioned copy of an event table."""
    spark = build_session("gameflow-compact")
    table = _TABLES[options.table].as_stored(spark, options.tables)
    days = compaction.compact(
        spark, table, options.tables, options.target, options.file_bytes
    )
    print(f"days rewritten: {len(days)}")


def _backfill_command(options: Namespace) -> None:
    """Backfill a typed event table with missing events from a topic."""
    spark = build_session("gameflow-backfill")
    table = backfill.open_event_table(spark, options.target)
    _save_or_show(
        backfill.backfill(table, open_topic(options.source).read(spark)), options
    )


def _widen_command(options: Namespace) -> None:
    """Copy the event tables, adding dropped fields. Stop ingest first and resume on the copy."""
    spark = build_session("gameflow-widen")
    rewrites.widen(
        spark, options.tables, options.target, _find_typed_tables(spark, options.tables)
    )


def _erase_command(options: Namespace) -> None:
    """Copy the event tables without the given players. Stop ingest first and resume on the copy."""
    spark = build_session("gameflow-erase")
    players = spark.read.parquet(options.players)
    sessions = spark.read.parquet(options.sessions)
    typed_tables = _find_typed_tables(spark, options.tables)
    rewrites.erase(players, sessions, options.tables, options.target, typed_tables)
    print(
        f"{options.tables} still holds their events: remove it once ingest uses {options.target}"
    )


def _split_dump_command(options: Namespace) -> None:
    """Split a raw dump of the game store into user and session tables."""
    entries = build_session("gameflow-split-dump").read.parquet(options.source)
    store_recovery.split_entries(entries).save(options.output)


def _restore_command(options: Namespace) -> None:
    """Rebuild the game store's users and sessions from a topic."""
    spark = build_session("gameflow-restore")
    with scratch.scope(spark):
        dump, unmatched_logins = store_recovery.restore(
            open_topic(options.source).read(spark)
        )
        dump.save(options.output)
        unmatched_logins.write.parquet(f"{options.output}/unclaimed_logins")


def _find_typed_tables(spark: SparkSession, folder: str) -> list[EventTable]:
    tables = [
        table
        for table in TYPED_TABLES
        if table.name in files.list_folder(spark, folder)
    ]
    if not tables:
        raise SystemExit(f"{folder} holds no event table")
    return tables


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=False)


def _get_trigger(options: Namespace) -> runner.Trigger:
    return (
        runner.AVAILABLE_NOW_TRIGGER
        if options.until_caught_up
        else runner.every(options.every)
    )


def _rule(options: Namespace) -> IdleTimeoutRule:
    return IdleTimeoutRule(options.idle_limit, options.forget_days)


def _catalog(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.catalog:
        return spark.read.schema(schemas.ITEM_CATALOG).parquet(options.catalog)
    return spark.createDataFrame(
        [(item,) for item in game.STOCKED_ITEMS], schemas.ITEM_CATALOG
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gameflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    result_args = _build_result_parser()
    stream_args = _build_stream_parser()
    game_args = _build_game_parser()

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> Callable:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    add_command("jobs", _list_jobs_command)

    add = add_command("run", _run_job_command, result_args)
    add("job", choices=JOBS, metavar="job", help="a name from the command 'jobs'")
    add("data_dir", help="the folder of raw tables")
    add("--output", help="a new folder for the tables that the job writes")
    add(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time of the report, dump or cutoff (UTC)",
    )

    add = add_command("ingest", _ingest_command, stream_args)
    add("source", help="the topic")
    add("output", help="the folder of the event tables")
    add(
        "--table",
        action="append",
        choices=_TABLES,
        help="a table to fill (default: all)",
    )
    add("--progress", help="a folder in which to log every batch")

    add = add_command("sql", _sql, result_args)
    add("tables", help="the folder of the event tables")
    add("statement")

    add_command("dump", _dump_command, result_args)("source", help="the topic")

    add = add_command("replay", _replay, game_args)
    add("source", help="the requests, in Parquet")
    add("output", help="a new folder for the tables")

    add = add_command("validate", _validate_command, stream_args, game_args)
    add("source", help="the folder in which Parquet files of requests arrive")
    add("output", help="the folder of the live tables")
    add(
        "--as-arrived",
        action="store_true",
        help="keep the log's order, and mark late requests",
    )

    add = add_command("status", _status_command, result_args)
    add("game", help="the output folder of a replay")
    add(
        "--live",
        action="store_true",
        help="the folder is the output of the command 'validate'",
    )
    add(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time of the report (UTC; default: now)",
    )

    add = add_command("follow", _follow_command, stream_args)
    add("report", choices=_LIVE_REPORTS)
    add("source", help="the topic")
    add("output", help="the folder of the live tables")
    add("--sessions", help="the session table that attributed-logins needs")

    add = add_command("compact", _compact_command)
    add("tables", help="the folder of the event tables")
    add("table", choices=[table.name for table in TYPED_TABLES])
    add("target", help="the folder of the copy")
    add(
        "--file-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="event text per file",
    )

    add = add_command("backfill", _backfill_command, result_args)
    add("source", help="the topic")
    add("target", help="the folder of the table")

    add = add_command("widen", _widen_command)
    add("tables", help="the folder of the event tables")
    add("target", help="a new folder for the copy")

    add = add_command("erase", _erase_command)
    add("tables", help="the folder of the event tables")
    add("target", help="a new folder for the copy")
    add(
        "--players",
        required=True,
        help="a table with the username of each player to erase",
    )
    add("--sessions", required=True, help="a table of session ids and their usernames")

    add = add_command("split-dump", _split_dump_command)
    add("source", help="the entries, in Parquet")
    add("output", help="a new folder for the tables")

    add = add_command("restore", _restore_command)
    add("source", help="the topic")
    add("output", help="a new folder for the tables")
    return parser


def _build_result_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_mutually_exclusive_group().add_argument
    add(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print this many rows (default: 20)",
    )
    return parser


def _build_stream_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument
    add("--checkpoint", required=True, help="the folder from which a restart resumes")
    add(
        "--batch-limit", type=int, help="the most files, or Kafka records, in one batch"
    )
    add = parser.add_mutually_exclusive_group().add_argument
    add(
        "--every",
        type=float,
        default=game.TRIGGER_SECONDS,
        help="seconds between batches",
    )
    add(
        "--until-caught-up",
        action="store_true",
        help="stop after what has arrived so far",
    )
    return parser


def _build_game_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--catalog",
        help=f"a table of stocked items (default: {', '.join(game.STOCKED_ITEMS)})",
    )
    add("--idle-limit", type=int, default=game.IDLE_TIMEOUT_SECONDS, metavar="SECONDS")
    add("--forget-days", action="store_true", help="take idle times modulo one day")
    add(
        "--resume-from",
        metavar="FOLDER",
        help="the output of the replay of all earlier requests",
    )
    add(
        "--publish-to",
        metavar="TOPIC",
        help="publish the event of each accepted request there",
    )
    return parser

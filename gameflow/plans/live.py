"""Jobs that replay the captured requests or topic through a streaming job.

Stateful jobs receive their input in several chunks and resume from their checkpoint for each
chunk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow.operators.outcome_reports import format_users
from gameflow.operators.publishing import describe_published
from gameflow.operators.replay import with_arrival_ts
from gameflow.plans.defaults import resolve_output_folder
from gameflow.sources import tables
from gameflow.sources.topic import FolderTopic
from gameflow.streaming import live_reports, playback
from gameflow.streaming.live_game import LiveGame
from gameflow.streaming.runner import LiveJob


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each micro-batch of requests against the state from previous batches."""
    return _run_request_stream(spark, data_dir, output).outcomes.read().drop("path_arg")


def stream_user_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each account's last activity, guild and inventory from the request stream."""
    return format_users(
        _run_request_stream(spark, data_dir, output).store.read()
    ).select(
        "username",
        "session_datetime",
        "guild",
        "inventory",
        "inventory_size",
        "rejected_actions",
    )


def stream_publish_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Turn the request stream into a new event topic, as the game server does, and read it back."""
    output = resolve_output_folder(spark, output)
    topic = FolderTopic.create(spark, f"{output}/topic")
    _run_request_stream(spark, data_dir, output, topic)
    return describe_published(topic.read(spark))


def stream_late_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate requests by first arrival, marking those older than the account's state ``late``."""
    game = _run_request_stream(spark, data_dir, output, as_arrived=True)
    return game.outcomes.read().drop("path_arg")


def stream_item_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly purchase counts for each item."""
    return _run_topic_stream(
        spark, data_dir, output, live_reports.HourlyPurchases
    ).counts.read()


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate events resent by the producer, storing each event once."""
    return _run_topic_stream(
        spark, data_dir, output, live_reports.DeduplicatedEvents
    ).events.read()


def stream_play_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep a table of play sessions, merging them when a late action closes a gap."""
    return _run_topic_stream(
        spark, data_dir, output, live_reports.PlaySessions
    ).sessions.read()


def stream_guild_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each player's most recently joined guild and count members per guild."""
    return _run_topic_stream(spark, data_dir, output, live_reports.GuildRoster).sizes()


def stream_join_then_buy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the purchases a player makes within ten minutes after each guild join."""
    return _run_topic_stream(
        spark, data_dir, output, live_reports.PurchasesAfterJoins
    ).joins.read()


def stream_attribute_logins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich streamed login events with a username, looked up by session cookie."""
    output = resolve_output_folder(spark, output)
    job = live_reports.AttributedLogins(
        spark, output, tables.session_records(spark, data_dir)
    )
    job.catch_up(
        tables.captured_topic(data_dir).read_stream(spark), f"{output}/checkpoint"
    )
    return job.logins.read()


def _run_request_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    topic: FolderTopic | None = None,
    as_arrived: bool = False,
) -> LiveGame:
    output = resolve_output_folder(spark, output)
    game = LiveGame(
        spark, output, tables.item_catalog(spark, data_dir), topic, as_arrived
    )
    requests = timestamp_source = tables.api_requests(spark, data_dir)
    if as_arrived:
        arrivals = tables.request_arrivals(spark, data_dir)
        # Derive chunk boundaries from the table that supplies the arrival time for most requests.
        use_arrivals = 2 * arrivals.count() >= requests.count()
        timestamp_source = (
            arrivals
            if use_arrivals
            else requests.selectExpr("request_ts AS arrival_ts")
        )
        requests = with_arrival_ts(requests, arrivals)
    timestamp_col = "arrival_ts" if as_arrived else "request_ts"
    playback.play(
        game, requests, F.unix_micros(timestamp_col), output, like=timestamp_source
    )
    return game


def _run_topic_stream[Job: LiveJob](
    spark: SparkSession, data_dir: str, output: str | None, job_class: type[Job]
) -> Job:
    output = resolve_output_folder(spark, output)
    job = job_class(spark, output)
    playback.play(
        job, tables.topic_records(spark, data_dir), F.unix_micros("msg_ts"), output
    )
    return job

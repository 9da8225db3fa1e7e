"""Jobs that replay the request log and report on or publish the results."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow.functions.clock import timestamp_literal
from gameflow.operators import outcome_reports, publishing
from gameflow.operators.event_tables import TYPED_TABLES
from gameflow.operators.replay import Replay, attribute_requests, replay
from gameflow.operators.routing import route
from gameflow.operators.store import Store, typed_users
from gameflow.plans.defaults import DUMP_TIME, resolve_output_folder
from gameflow.sources import scratch, tables
from gameflow.sources.topic import FolderTopic
from gameflow.streaming import ingest
from gameflow.streaming.runner import AVAILABLE_NOW_TRIGGER

_DAILY_EVENT_COUNTS = """
    SELECT table_name, CAST(`timestamp` AS date) AS event_date, event_type, item_type,
           count(*) AS events, count(DISTINCT username) AS players
    FROM (
        SELECT 'events_buy' AS table_name, `timestamp`, event_type, item_type, username
        FROM events_buy
        UNION ALL SELECT 'events_guild', `timestamp`, event_type, NULL, username FROM events_guild
        UNION ALL SELECT 'events_user', `timestamp`, event_type, NULL, NULL FROM events_user
    )
    GROUP BY ALL
"""


def replay_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the full request log from empty state and write the outcomes and final store."""
    output = resolve_output_folder(spark, output)
    with scratch.scope(spark):
        return _replay(spark, data_dir).save(output).outcomes.drop("path_arg")


def resume_replay_from_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DUMP_TIME,
) -> DataFrame:
    """Replay requests at or after ``as_of``, starting from the store dump taken at that time."""
    routed, catalog = _load_inputs(spark, data_dir)
    remaining_requests = routed.filter(F.col("request_ts") >= timestamp_literal(as_of))
    output = resolve_output_folder(spark, output)
    with scratch.scope(spark):
        users = scratch.stage(typed_users(tables.user_records(spark, data_dir)))
        initial_store = Store.from_dump(users, tables.session_records(spark, data_dir))
        replay_result = replay(remaining_requests, catalog, initial_store).save(output)
    return replay_result.outcomes.drop("request_ts", "path_arg")


def response_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the server's response message for each request."""
    responses = outcome_reports.with_message(_replay(spark, data_dir).outcomes)
    return responses.select("request_id", "outcome", "message")


def user_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each account's final state: last activity, guild and inventory."""
    columns = [
        "username",
        "signup_ts",
        "session_datetime",
        "guild",
        "inventory",
        "inventory_size",
    ]
    output = resolve_output_folder(spark, output)
    with scratch.scope(spark):
        users = outcome_reports.format_users(_replay(spark, data_dir).end())
        return tables.save(users.select(*columns), f"{output}/user_state")


def inventory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted purchases by player and item."""
    return outcome_reports.inventory_counts(_replay(spark, data_dir).bought_items())


def running_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer's cumulative inventory after each accepted purchase."""
    return outcome_reports.running_inventory(_replay(spark, data_dir).bought_items())


def request_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily acceptance and rejection rates by action and reason."""
    return outcome_reports.outcome_rates(_replay(spark, data_dir).outcomes)


def expired_session_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each session expiry lockout, its rejected actions and the login that ended it."""
    return outcome_reports.find_lockouts(_replay(spark, data_dir).outcomes)


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel by signup date: signup, purchase, guild join, return login."""
    return outcome_reports.signup_funnel(_replay(spark, data_dir).outcomes)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each signup-week cohort."""
    return outcome_reports.retention_cohorts(_replay(spark, data_dir).outcomes)


def session_timeout_sweep(
    spark: SparkSession,
    data_dir: str,
    limits: Sequence[int] = (1800, 7200, 28_800, 86_400),
) -> DataFrame:
    """Count rejected actions and affected players for each candidate idle timeout."""
    return outcome_reports.timeout_sweep(
        attribute_requests(*_load_inputs(spark, data_dir)), limits
    )


def action_outcomes_day_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purchase and join outcomes: server rule (idle time modulo 24h) vs. intended rule."""
    return outcome_reports.day_wrap_comparison(
        attribute_requests(*_load_inputs(spark, data_dir))
    )


def publish_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the accepted requests as JSON events to a new topic, and read them back."""
    topic = _publish(spark, data_dir, resolve_output_folder(spark, output))
    return publishing.describe_published(topic.read(spark))


def spoofed_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published event fields that differ from the true value because of a client header."""
    outcomes = _replay(spark, data_dir).outcomes
    return publishing.find_spoofed_fields(
        tables.api_requests(spark, data_dir), outcomes
    )


def requests_to_event_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline: validate, publish, stream into the typed tables, and count in SQL."""
    output = resolve_output_folder(spark, output)
    topic = _publish(spark, data_dir, output)
    ingest.run(
        spark,
        topic,
        output,
        f"{output}/checkpoints",
        TYPED_TABLES,
        AVAILABLE_NOW_TRIGGER,
    )
    for table in TYPED_TABLES:
        table.register(spark, output)
    return spark.sql(_DAILY_EVENT_COUNTS)


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return route(tables.api_requests(spark, data_dir)), tables.item_catalog(
        spark, data_dir
    )


def _replay(spark: SparkSession, data_dir: str) -> Replay:
    return replay(*_load_inputs(spark, data_dir))


def _publish(spark: SparkSession, data_dir: str, output: str) -> FolderTopic:
    topic = FolderTopic(f"{output}/topic")
    with scratch.scope(spark):
        replay_result = replay(
            *_load_inputs(spark, data_dir), keep=publishing.SENT_COLUMNS
        )
        topic.publish(
            publishing.build_event_records(replay_result.requests, replay_result),
            producer="replay",
        )
    return topic

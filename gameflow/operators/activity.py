"""Player activity, session and client metrics computed from topic events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameflow import game
from gameflow.functions.clock import SECONDS_PER_HOUR, floor_to_multiple, utc_date
from gameflow.functions.http import host_domain
from gameflow.operators import events
from gameflow.operators.joins import with_share
from gameflow.operators.ordered import aggregate_preceding_rows, total
from gameflow.operators.spans import assign_run_numbers

# Maps each event type to the name of its count column.
_COUNT_COLUMNS = {
    game.BUY: "purchases",
    game.JOIN: "joins",
    game.SIGNUP: "signups",
    game.LOGIN: "logins",
}


def type_count_aggregates(*event_types: str) -> list[Column]:
    """Build a count aggregate for each of the given event types."""
    return [
        F.expr(f"count_if(event_type = '{t}') AS {_COUNT_COLUMNS[t]}")
        for t in event_types
    ]


def event_type_counts(records: DataFrame) -> DataFrame:
    """Compute the event count, share of total and time range for each event type."""
    counts = (
        events.read_events(records)
        .groupBy("event_type")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("min(msg_ts) AS first_ts"),
            F.expr("max(msg_ts) AS last_ts"),
        )
    )
    counts_with_share = with_share(counts, "events")
    return counts_with_share.select(
        "event_type", "events", "share", "first_ts", "last_ts"
    )


def client_breakdown(records: DataFrame) -> DataFrame:
    """Count events by type and distinct players for each host domain and user agent."""
    is_known_type = F.col("event_type").isin(*_COUNT_COLUMNS)
    return (
        events.read_events(records, "username", "host", "user_agent")
        .groupBy(host_domain("host").alias("host_domain"), "user_agent")
        .agg(
            *type_count_aggregates(*_COUNT_COLUMNS),
            (F.count("*") - F.count_if(is_known_type)).alias("other_events"),
            F.expr("count(DISTINCT username) AS players"),
        )
    )


def build_session_spans(actions: DataFrame, *aggregates: Column) -> DataFrame:
    """Pre-aggregate each player's actions into spans too short to contain a session boundary."""
    bucket = floor_to_multiple(
        F.unix_seconds("msg_ts"), game.IDLE_TIMEOUT_SECONDS
    ).alias("slot")
    bounds = [F.expr("min(msg_ts) AS start_ts"), F.expr("max(msg_ts) AS end_ts")]
    return actions.groupBy("username", bucket).agg(*bounds, *aggregates).drop("slot")


def number_sessions(spans: DataFrame) -> DataFrame:
    """Assign a ``session_no`` to each span, starting at 1 for each player."""
    start = F.unix_seconds("start_ts")
    end = F.unix_seconds("end_ts")
    return assign_run_numbers(
        spans, "session_no", "username", start, end, game.IDLE_TIMEOUT_SECONDS
    )


def merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge pre-aggregated spans or sessions that are within the idle timeout of each other."""
    return (
        number_sessions(spans)
        .groupBy("username", "session_no")
        .agg(
            F.expr("min(start_ts) AS start_ts"),
            F.expr("max(end_ts) AS end_ts"),
            F.expr("sum(purchases) AS purchases"),
            F.expr("sum(joins) AS joins"),
        )
    )


def play_sessions(records: DataFrame) -> DataFrame:
    """Sessionize each player's actions, splitting on gaps longer than the idle timeout."""
    actions = events.read_player_actions(records)
    return merge_sessions(
        build_session_spans(actions, *type_count_aggregates(*game.PLAY_ACTIONS))
    )


def daily_active_players(records: DataFrame) -> DataFrame:
    """Compute exact counts of daily active, new and rolling seven-day active players.

    Each active date is expanded to seven days, stopping before the player's next active date.
    A player's ranges never overlap, so the seven-day metric needs no distinct count.
    """
    active_days = events.read_player_actions(records).select(
        "username", utc_date("msg_ts").alias("played")
    )
    player_window = "(PARTITION BY username ORDER BY played)"
    return (
        active_days.distinct()
        .selectExpr(
            "played",
            f"lag(played) OVER {player_window} IS NULL AS is_first",
            f"least(played + 6, lead(played) OVER {player_window} - 1) AS counts_until",
        )
        .selectExpr("*", "explode(sequence(played, counts_until)) AS event_date")
        .groupBy("event_date")
        .agg(
            F.expr("count_if(played = event_date) AS active_players"),
            F.expr("count_if(played = event_date AND is_first) AS new_players"),
            F.expr("count(*) AS weekly_players"),
        )
        .filter("active_players > 0")
    )


def hourly_active_players(records: DataFrame) -> DataFrame:
    """Count active and inactive players at each hour boundary.

    Players are active if they acted within the idle timeout, and inactive if they last acted
    before that.
    """
    first_hour = f"ceil(unix_seconds(msg_ts) / {SECONDS_PER_HOUR})"
    last_hour = f"floor((unix_seconds(msg_ts) + {game.IDLE_TIMEOUT_SECONDS}) / {SECONDS_PER_HOUR})"
    hourly_counts = (
        events.read_player_actions(records)
        .selectExpr("username", f"explode(sequence({first_hour}, {last_hour})) AS hour")
        .distinct()
        .selectExpr("hour", "hour = min(hour) OVER (PARTITION BY username) AS is_first")
        .groupBy("hour")
        .agg(
            F.expr("count(*) AS active_players"),
            F.expr("count_if(is_first) AS new_players"),
        )
        .withColumn("series", F.lit(0))
    )
    return aggregate_preceding_rows(
        hourly_counts, "series", ["hour"], {"known": total("new_players")}
    ).selectExpr(
        f"timestamp_seconds(hour * {SECONDS_PER_HOUR}) AS as_of",
        "active_players",
        "known + new_players - active_players AS inactive_players",
    )

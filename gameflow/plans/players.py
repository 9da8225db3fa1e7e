"""Player activity reports built from the event topic."""

from pyspark.sql import DataFrame, SparkSession

from gameflow.operators import activity, sketches
from gameflow.operators.events import read_player_actions
from gameflow.plans.defaults import resolve_output_folder
from gameflow.sources.tables import save, topic_records


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's events by type."""
    return activity.event_type_counts(topic_records(spark, data_dir))


def client_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by the host domain and user agent in their headers."""
    return activity.client_breakdown(topic_records(spark, data_dir))


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's actions using the game's idle timeout."""
    return activity.play_sessions(topic_records(spark, data_dir))


def daily_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of daily active, new and rolling seven-day active players."""
    return activity.daily_active_players(topic_records(spark, data_dir))


def active_players_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players active within the idle timeout as of the start of each hour."""
    return activity.hourly_active_players(topic_records(spark, data_dir))


def approx_active_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily player sketches and estimate distinct players per day, per week and overall."""
    daily_sketches = sketches.daily_player_sketches(
        read_player_actions(topic_records(spark, data_dir))
    )
    return sketches.players_by_period(
        save(daily_sketches, f"{resolve_output_folder(spark, output)}/daily_players")
    )


def approx_idle_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the gap between a player's actions to evaluate the idle timeout."""
    return sketches.idle_gap_quantiles(
        read_player_actions(topic_records(spark, data_dir))
    )

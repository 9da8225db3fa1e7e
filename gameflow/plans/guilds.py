"""Guild reports built from topic events."""

from pyspark.sql import DataFrame, SparkSession

from gameflow.operators import guilds
from gameflow.operators.events import read_guild_joins
from gameflow.sources.tables import topic_records


def guild_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's current guild."""
    return guilds.summarize_membership(read_guild_joins(topic_records(spark, data_dir)))


def guild_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's membership history as validity intervals (SCD Type 2)."""
    return guilds.build_membership_history(
        read_guild_joins(topic_records(spark, data_dir))
    )


def guild_sizes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each guild's daily member count, gains and losses."""
    return guilds.daily_guild_sizes(read_guild_joins(topic_records(spark, data_dir)))


def guild_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player switches by source and destination guild."""
    return guilds.compute_net_switch_flows(
        read_guild_joins(topic_records(spark, data_dir))
    )


def guild_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score guilds by PageRank over the graph of player switches between guilds."""
    return guilds.compute_guild_pagerank(
        read_guild_joins(topic_records(spark, data_dir))
    )

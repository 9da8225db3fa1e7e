"""Jobs that train a model on the event topic and generate predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow.functions.clock import timestamp_literal
from gameflow.models import churn, next_item, recommendations, segments
from gameflow.operators import events
from gameflow.plans.defaults import DUMP_TIME
from gameflow.sources.tables import item_catalog, topic_records


def churn_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = DUMP_TIME
) -> DataFrame:
    """Predict each player's probability of not playing in the two weeks starting at ``as_of``."""
    return churn.churn_scores(
        events.read_player_actions(topic_records(spark, data_dir)), as_of
    )


def next_item_prediction(
    spark: SparkSession, data_dir: str, as_of: datetime = DUMP_TIME
) -> DataFrame:
    """Return the predicted and actual item for each purchase at or after ``as_of``."""
    purchases = events.purchases(topic_records(spark, data_dir))
    return next_item.predict_next_items(purchases, item_catalog(spark, data_dir), as_of)


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment players into four play styles by items purchased and guild join frequency."""
    actions = events.read_player_actions(topic_records(spark, data_dir), "item_type")
    return segments.player_segments(actions)


def guild_recommendations(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DUMP_TIME,
    context: int = recommendations.CONTEXT_GUILDS,
) -> DataFrame:
    """Recommend five new guilds per player, training on guild joins before ``as_of``.

    Two guilds co-occur if they are at most ``context`` positions apart in a player's join history.
    """
    training_records = topic_records(spark, data_dir).filter(
        F.col("msg_ts") < timestamp_literal(as_of)
    )
    memberships = recommendations.get_memberships(
        events.read_guild_joins(training_records)
    )
    return recommendations.recommend_guilds(
        recommendations.train(memberships, context), memberships
    )

"""Purchase reports built from the event topic."""

from pyspark.sql import DataFrame, SparkSession

from gameflow.operators import purchases
from gameflow.sources.tables import topic_records


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases and distinct buyers per item."""
    return purchases.item_counts(topic_records(spark, data_dir))


def item_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holdings per item from each player's latest reported inventory."""
    return purchases.item_holdings(topic_records(spark, data_dir))


def purchase_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of purchases by date, item and user agent for dashboards."""
    return purchases.purchase_cube(topic_records(spark, data_dir))


def top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buyers by purchase count for each week and item."""
    return purchases.top_buyers(topic_records(spark, data_dir))


def item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item-to-item transitions between each player's consecutive purchases."""
    return purchases.item_transitions(topic_records(spark, data_dir))


def basket_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of items bought in the same play session."""
    return purchases.basket_item_pairs(topic_records(spark, data_dir))


def purchases_by_guild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to the buyer's guild at the time of purchase."""
    return purchases.purchases_by_guild(topic_records(spark, data_dir))

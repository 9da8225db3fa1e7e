"""Purchase and inventory metrics from the topic's purchase events. Resends are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow import game
from gameflow.functions.clock import MICROS_PER_SECOND, utc_date, utc_week
from gameflow.operators import activity, events
from gameflow.operators.joins import salted_join, with_share
from gameflow.operators.ordered import greatest, latest, aggregate_preceding_rows, total
from gameflow.schemas import EVENT_ORDER
from gameflow.sources.scratch import stage

_PURCHASE_COUNT = "count(*) AS purchases"
_BUYER_COUNT = "count(DISTINCT username) AS buyers"


def item_counts(records: DataFrame) -> DataFrame:
    """Return each item's purchase count, distinct buyer count and share of all purchases."""
    purchases = events.read_events(records, "username", "item_type", types=[game.BUY])
    counts = purchases.groupBy("item_type").agg(
        F.expr(_PURCHASE_COUNT), F.expr(_BUYER_COUNT)
    )
    return with_share(counts, "purchases")


def item_holdings(records: DataFrame) -> DataFrame:
    """Aggregate holdings per item from each player's latest reported inventory."""
    snapshots = events.read_events(records, "username", "inventory", types=[game.BUY])
    return (
        snapshots.filter("username IS NOT NULL")
        .groupBy("username")
        .agg(events.last_non_null(F.col("inventory")).alias("inventory"))
        .selectExpr("username", "explode(inventory) AS item_type")
        .groupBy("username", "item_type")
        .agg(F.expr("count(*) AS held"))
        .groupBy("item_type")
        .agg(
            F.expr("count(*) AS holders"),
            F.expr("sum(held) AS units"),
            F.expr("max(held) AS most_held"),
            F.expr("min(struct(-held, username)).username AS top_holder"),
        )
    )


def purchase_cube(records: DataFrame) -> DataFrame:
    """Count purchases and exact distinct buyers for every combination of day, item and user agent.

    Rows are pre-aggregated per buyer and cell before the cube expands them into eight grouping sets.
    """
    dimensions = ["event_date", "item_type", "user_agent"]
    return (
        events.read_events(
            records, "username", "item_type", "user_agent", types=[game.BUY]
        )
        .withColumn("event_date", utc_date("msg_ts"))
        .groupBy(*dimensions, "username")
        .agg(F.expr(_PURCHASE_COUNT))
        .cube(*dimensions)
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr("sum(purchases) AS purchases"),
            F.expr(_BUYER_COUNT),
        )
        .select("rolled_up", *dimensions, "purchases", "buyers")
    )


def top_buyers(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` buyers per item and week. Each task keeps only its local top N."""
    rank_expr = """row_number() OVER (
        PARTITION BY week_start, item_type ORDER BY purchases DESC, username) AS place"""
    return (
        events.purchases(records)
        .groupBy(utc_week("msg_ts").alias("week_start"), "item_type", "username")
        .agg(F.expr(_PURCHASE_COUNT))
        .selectExpr("week_start", "item_type", rank_expr, "username", "purchases")
        .filter(f"place <= {top_n}")
    )


def item_transitions(records: DataFrame) -> DataFrame:
    """Count item-to-item transitions between each player's consecutive purchases."""
    aggregates = {"from_item": latest("item_type")}
    counts = (
        aggregate_preceding_rows(
            events.purchases(records), "username", EVENT_ORDER, aggregates
        )
        .filter("from_item IS NOT NULL")
        .groupBy("from_item", F.expr("item_type AS to_item"))
        .agg(
            F.expr("count(*) AS transitions"),
            F.expr("count(DISTINCT username) AS players"),
        )
    )
    return with_share(counts, "transitions", "from_item")


def purchases_by_guild(records: DataFrame) -> DataFrame:
    """Count purchases by item and by the buyer's guild at the time of purchase."""
    actions = events.read_player_actions(records, "item_type", "guild_name").select(
        "username",
        *EVENT_ORDER,
        events.when_event_type(game.BUY, "item_type").alias("item_type"),
        events.when_event_type(game.JOIN, "guild_name").alias("joined"),
    )
    return (
        aggregate_preceding_rows(
            actions, "username", EVENT_ORDER, {"guild_name": latest("joined")}
        )
        .filter("item_type IS NOT NULL")
        .groupBy("guild_name", "item_type")
        .agg(F.expr(_PURCHASE_COUNT), F.expr(_BUYER_COUNT))
    )


def basket_item_pairs(records: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for pairs of items bought in the same play session.

    Each session is reduced to its itemset, and identical itemsets are collapsed into one weighted
    row. Pairs are generated only from these distinct itemsets, and every pair appears in the result.
    """
    actions = events.read_player_actions(records, "item_type")
    items = F.collect_set(events.when_event_type(game.BUY, "item_type")).alias("items")
    itemsets = stage(
        activity.number_sessions(activity.build_session_spans(actions, items))
        .groupBy("username", "session_no")
        .agg(F.expr("sort_array(array_distinct(flatten(collect_set(items)))) AS items"))
        .filter("size(items) > 0")
        .groupBy("items")
        .agg(F.expr("count(*) AS baskets"))
    )
    exploded_items = itemsets.selectExpr("explode(items) AS item_a", "items", "baskets")
    item_support = exploded_items.groupBy("item_a").agg(F.sum("baskets"))
    pairs = (
        exploded_items.repartition("item_a", "items")
        .selectExpr(
            "item_a", "explode(array_remove(items, item_a)) AS item_b", "baskets"
        )
        .groupBy("item_a", "item_b")
        .agg(F.expr("sum(baskets) AS baskets"))
    )
    pairs = salted_join(pairs, item_support.toDF("item_a", "with_a"), "item_a")
    pairs = salted_join(pairs, item_support.toDF("item_b", "with_b"), "item_b")
    return pairs.withColumn(
        "everything", itemsets.agg(F.sum("baskets")).scalar()
    ).selectExpr(
        "item_a",
        "item_b",
        "baskets",
        "baskets / with_a AS confidence",
        "(baskets / with_a) / (with_b / everything) AS lift",
    )


def purchases_after_joins(actions: DataFrame, within_seconds: int) -> DataFrame:
    """Count the player's purchases from each guild join to ``within_seconds`` later, inclusive.

    To avoid a range join, a running purchase count is computed in reverse time order. Each guild
    join takes the difference between the counts at the two bounds of its window.
    """
    timeline = actions.withColumn("back", F.expr("-unix_micros(msg_ts)"))
    window_micros = within_seconds * MICROS_PER_SECOND
    bounds = timeline.filter(f"event_type = '{game.JOIN}'").selectExpr(
        "username",
        "guild_name",
        *EVENT_ORDER,
        f"stack(2, back - {window_micros}, 0, back, 2) AS (back, turn)",
    )
    purchases = timeline.filter(f"event_type = '{game.BUY}'").withColumn(
        "turn", F.lit(1)
    )
    order = ["back", "turn", "msg_partition", "msg_offset"]
    aggregates = {
        "passed": total(F.expr("bigint(turn = 1)")),
        "nearest": greatest(F.expr("IF(turn = 1, back, NULL)")),
    }
    return (
        aggregate_preceding_rows(
            bounds.unionByName(purchases.select(*bounds.columns)),
            "username",
            order,
            aggregates,
        )
        .filter("turn != 1")
        .withColumnRenamed("msg_ts", "joined_ts")
        .groupBy("msg_partition", "msg_offset", "username", "guild_name", "joined_ts")
        .agg(
            F.expr("max(passed) - min(passed) AS purchases"),
            F.expr("timestamp_micros(-max(nearest)) AS first_purchase_ts"),
        )
        .withColumn(
            "first_purchase_ts", F.expr("IF(purchases > 0, first_purchase_ts, NULL)")
        )
    )

"""Next-item prediction from a player's last purchase and purchase history.

The candidates for each purchase are the player's previous item, their most purchased item so far
(the favourite), and the best remaining catalog item. The remaining items differ only in their
transition frequency from the previous item in the training data, so only the most frequent needs
scoring. One model scores all candidates from counts stored in tables, so it scales to any catalog.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameflow.functions.clock import timestamp_literal
from gameflow.models import classifier
from gameflow.operators.joins import salted_join, with_membership_flag, with_share
from gameflow.operators.ordered import greatest, latest, aggregate_preceding_rows, total
from gameflow.schemas import EVENT_ORDER
from gameflow.sources.scratch import stage

_FEATURES = (
    "is_previous",
    "is_favourite",
    "is_previous AND is_favourite",
    "coalesce(share, 0)",
    "ln(bought)",
    "IF(is_previous, ln(bought), 0)",
    "IF(is_previous, previous.times / (bought + 1), 0)",
    "IF(is_favourite, favourite.times / (bought + 1), 0)",
)
# Three distinct items guarantee at least one that is neither the previous item nor the favourite.
_NUM_TOP_SUCCESSORS = 3


def predict_next_items(
    purchases: DataFrame, catalog: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on purchases before ``cutoff`` and predict the rest, excluding each player's first.

    Each prediction uses only the model and that player's earlier purchases of catalog items.
    """
    catalog_purchases = with_membership_flag(
        purchases, "is_stocked", "item_type", catalog
    ).filter("is_stocked")
    history = stage(
        _with_history(catalog_purchases.select("username", "item_type", *EVENT_ORDER))
    )
    is_training = F.col("msg_ts") < timestamp_literal(cutoff)

    by_transition = history.filter(is_training).groupBy(
        "previous_item", F.expr("item_type AS candidate")
    )
    transitions = stage(with_share(by_transition.count(), "count", "previous_item"))
    history = _with_successor(history, transitions, catalog)
    candidate_items = "array_distinct(array_compact(array(previous_item, favourite.item_type, successor)))"
    candidates = history.selectExpr(
        "*", f"explode({candidate_items}) AS candidate"
    ).selectExpr(
        "*",
        "candidate = previous_item AS is_previous",
        "candidate = favourite.item_type AS is_favourite",
    )
    candidates = stage(
        salted_join(candidates, transitions, "previous_item", "candidate")
    )

    model = classifier.train(
        candidates.filter(is_training), _FEATURES, "candidate = item_type", 2
    )
    group_keys = ("msg_partition", "msg_offset", "username", "previous_item")
    return (
        model.with_probabilities(candidates.filter(~is_training))
        .groupBy(*group_keys, "item_type")
        .agg(
            F.expr(
                "max(struct(probabilities[1] AS probability, is_previous, candidate)) AS best"
            )
        )
        .selectExpr(
            *group_keys,
            "item_type AS actual_item",
            "best.candidate AS predicted_item",
            "best.probability",
        )
    )


def _with_successor(
    history: DataFrame, transitions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add the previous item's most frequent ``successor``, excluding itself and the favourite.

    If no other item ever followed it, the remaining items tie, so fall back to the first by name.
    """
    by_count = Window.partitionBy("previous_item").orderBy(
        F.desc("count"), F.desc("candidate")
    )
    ranked = transitions.withColumn("rank", F.row_number().over(by_count))
    sorted_candidates = F.expr(
        "sort_array(collect_list(struct(rank, candidate))).candidate AS leaders"
    )
    top_successors = (
        ranked.filter(F.col("rank") <= _NUM_TOP_SUCCESSORS)
        .groupBy("previous_item")
        .agg(sorted_candidates)
    )
    fallback_items = [
        item
        for (item,) in catalog.dropna()
        .distinct()
        .sort(catalog.columns)
        .take(_NUM_TOP_SUCCESSORS)
    ]
    items = F.concat(
        F.coalesce("leaders", F.array()), F.lit(fallback_items).cast("array<string>")
    )
    eligible_items = F.array_except(
        items, F.array("previous_item", "favourite.item_type")
    )
    joined = salted_join(history, top_successors, "previous_item")
    return joined.withColumn("successor", F.get(eligible_items, 0)).drop("leaders")


def _with_history(purchases: DataFrame) -> DataFrame:
    """Add purchase history features and drop each player's first purchase.

    ``bought`` is the number of earlier purchases. ``previous`` and ``favourite`` are structs with
    an ``item_type`` and its purchase count, ``times``.
    """
    keyed = purchases.withColumn("holding", F.to_json(F.array("username", "item_type")))
    with_counts = aggregate_preceding_rows(
        keyed, "holding", EVENT_ORDER, {"held": total(F.lit(1))}
    ).drop("holding")
    item_stats = F.expr("struct(held + 1 AS times, msg_ts, item_type)")
    aggregations = {
        "previous": latest(item_stats),
        "favourite": greatest(item_stats),
        "bought": total(F.lit(1)),
    }
    history = aggregate_preceding_rows(
        with_counts, "username", EVENT_ORDER, aggregations
    ).filter("previous IS NOT NULL")
    return history.drop("held").withColumn("previous_item", F.col("previous.item_type"))

"""Player segmentation using k-means on each player's distribution of actions."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameflow import game
from gameflow.session import run_concurrently
from gameflow.sources.scratch import stage

Point = Sequence[float]

_NUM_INITS = 3
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200


def player_segments(
    actions: DataFrame, num_segments: int = 4, items: Sequence[str] = game.STOCKED_ITEMS
) -> DataFrame:
    """Return each player's segment and action shares for guild joins and each of ``items``."""
    is_buy = F.col("event_type") == game.BUY
    conditions = {
        f"{item}_share": is_buy & (F.col("item_type") == item) for item in items
    }
    conditions["join_share"] = F.col("event_type") == game.JOIN
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions.items()
    ]
    players = stage(
        actions.groupBy("username").agg(F.count("*").alias("actions"), *shares)
    )
    centres = find_centres(players, list(conditions), num_segments)
    return players.withColumn(
        "segment", _nearest_centre(list(conditions), centres)["segment"]
    )


def find_centres(df: DataFrame, columns: Sequence[str], k: int) -> list[Point]:
    """Return up to ``k`` sorted cluster centres, each the mean of the rows assigned to it.

    Fewer are returned only if there are fewer than ``k`` distinct points. MLlib can leave a cluster
    empty, in which case it is reseeded with the point farthest from its assigned centre.
    """
    if df.isEmpty():
        return [[0.0] * len(columns)]
    centres = _fit_best_kmeans(df, columns, k)
    for _ in range(_MAX_ITERATIONS):
        clusters = (
            df.withColumn("nearest", _nearest_centre(columns, centres))
            .groupBy("nearest.segment")
            .agg(
                F.array(*map(F.avg, columns)).alias("mean"),
                F.max(
                    F.struct("nearest.distance", F.array(*columns).alias("point"))
                ).alias("far"),
                (F.min(F.array(*columns)) != F.max(F.array(*columns))).alias(
                    "can_split"
                ),
            )
            .collect()
        )
        means = [cluster.mean for cluster in clusters]
        outliers = [cluster.far for cluster in clusters if cluster.can_split]
        if len(means) < k and outliers:
            means.append(max(outliers).point)
        elif all(math.dist(c.mean, centres[c.segment]) <= _TOLERANCE for c in clusters):
            return sorted(centres[cluster.segment] for cluster in clusters)
        centres = means
    return sorted(centres)


def _fit_best_kmeans(df: DataFrame, columns: Sequence[str], k: int) -> list[Point]:
    """Return the lowest-cost centres over several seeds, as one run can hit a poor local optimum."""
    vectors = df.select(array_to_vector(F.array(*columns)).alias("features"))
    fit_tasks = [
        partial(
            KMeans(k=k, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS).fit, vectors
        )
        for seed in range(_NUM_INITS)
    ]
    best_model = min(
        run_concurrently(df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _nearest_centre(columns: Sequence[str], centres: Sequence[Point]) -> Column:
    """Return a struct of the nearest centre's squared ``distance`` and its index, ``segment``."""
    candidates = []
    for segment, centre in enumerate(centres):
        squared_distance = " + ".join(
            f"pow(`{name}` - {coord!r}D, 2)" for name, coord in zip(columns, centre)
        )
        candidates.append(
            f"struct({squared_distance} AS distance, {segment} AS segment)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")

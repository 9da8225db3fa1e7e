"""Guild recommendations based on co-occurrence.

Two guilds are related if they appear close together in a player's join history. A guild's score for
a player is its maximum affinity with any guild they have joined, plus a small popularity term. No
guild pairs are pruned from the model, but each player is joined to only the top-ranked neighbours
of their guilds, which bounds the join fan-out even for highly connected guilds.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow.operators.joins import salted_join, with_share
from gameflow.operators.ordered import aggregate_preceding_rows, total
from gameflow.schemas import EVENT_ORDER
from gameflow.sources.scratch import stage

CONTEXT_GUILDS = 3
# Shrinkage halves the affinity of a guild pair observed for this many players.
_SHRINKAGE_PLAYERS = 2
_POPULARITY_WEIGHT = 0.1


@dataclass(frozen=True)
class GuildModel:
    """The ``affinities`` between each guild and its ``related`` guilds, and guild ``popularity``.

    Both DataFrames include each candidate's ``score`` and zero-based ``rank``.
    """

    affinities: DataFrame
    popularity: DataFrame


def get_memberships(join_events: DataFrame) -> DataFrame:
    """Return each player's distinct guilds, numbered by ``step`` in order of latest join."""
    latest_joins = (
        join_events.groupBy("username", "guild_name")
        .agg(F.max(F.struct(*EVENT_ORDER)).alias("at"))
        .select("username", "guild_name", "at.*")
    )
    numbered = aggregate_preceding_rows(
        latest_joins, "username", EVENT_ORDER, {"step": total(F.lit(1))}
    )
    return stage(numbered.drop(*EVENT_ORDER))


def train(memberships: DataFrame, context_size: int = CONTEXT_GUILDS) -> GuildModel:
    """Train on ``get_memberships`` output, pairing each guild with the next ``context_size`` joined.

    Affinity is a pair's share of the guild's co-occurrences, shrunk when few players support it.
    """
    if context_size < 1:
        raise ValueError("the context must be at least one guild")
    next_steps = f"explode(sequence(step + 1, step + {context_size})) AS step"
    cooccurrences = (
        memberships.selectExpr("username", "guild_name AS earlier", next_steps)
        .join(memberships, ["username", "step"])
        .selectExpr(
            "stack(2, earlier, guild_name, guild_name, earlier) AS (guild_name, related)"
        )
        .groupBy("guild_name", "related")
        .count()
    )
    member_counts = memberships.groupBy("guild_name").agg(
        F.expr("-count(*) AS fewer"), F.expr("0 AS chart")
    )
    popularity = stage(
        aggregate_preceding_rows(
            member_counts, "chart", ["fewer", "guild_name"], {"rank": total(F.lit(1))}
        )
        .withColumn(
            "popularity", -F.col("fewer") / memberships.groupBy().count().scalar()
        )
        .selectExpr(
            "guild_name",
            "rank",
            "popularity",
            f"{_POPULARITY_WEIGHT} * popularity score",
        )
    )
    affinities = with_share(cooccurrences, "count", "guild_name").selectExpr(
        "guild_name",
        "related",
        f"share * count / (count + {_SHRINKAGE_PLAYERS}) AS affinity",
    )
    scored = salted_join(
        affinities, popularity.selectExpr("guild_name AS related", "score"), "related"
    )
    scored = scored.withColumn("score", F.expr("score + affinity")).selectExpr(
        "*", "-score less"
    )
    ranked = aggregate_preceding_rows(
        scored, "guild_name", ["less", "related"], {"rank": total(F.lit(1))}
    )
    return GuildModel(stage(ranked.drop("less")), popularity)


def recommend_guilds(
    model: GuildModel, memberships: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return each player's ``top_k`` highest-scoring guilds not yet joined, breaking ties by name.

    The result is exact even though the ranked lists are truncated. A recommended guild takes its
    score from a list where only the player's own guilds and other recommendations can outrank it.
    """
    search_depths = memberships.groupBy("username").agg(
        F.expr(f"count(*) + {top_k - 1} AS depth")
    )
    max_ranks = model.affinities.groupBy("guild_name").agg(
        F.max("rank").alias("last_rank")
    )
    rank_limits = salted_join(
        salted_join(memberships, search_depths, "username"),
        max_ranks,
        "guild_name",
        how="inner",
    )
    affinity_ranks = rank_limits.selectExpr(
        "*", "explode(sequence(0L, least(depth, last_rank))) AS rank"
    )
    related = salted_join(
        affinity_ranks, model.affinities, "guild_name", "rank", how="inner"
    )
    popularity_ranks = search_depths.selectExpr(
        "username", "explode(sequence(0L, depth)) AS rank"
    )
    popular = salted_join(popularity_ranks, model.popularity, "rank", how="inner")
    rank_expr = "row_number() OVER (PARTITION BY username ORDER BY score DESC, guild_name) AS place"
    return (
        related.selectExpr("username", "related AS guild_name", "score")
        .union(popular.select("username", "guild_name", "score"))
        .union(memberships.selectExpr("username", "guild_name", "NULL"))
        .groupBy("username", "guild_name")
        .agg(F.expr("max(score) AS score"), F.expr("bool_or(score IS NULL) AS is_own"))
        .filter("NOT is_own")
        .selectExpr("username", rank_expr, "guild_name", "score")
        .filter(f"place <= {top_k}")
    )

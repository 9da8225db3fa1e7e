"""Iterative graph algorithms implemented with joins and aggregations.

Adjacency lists are never collected, so high-degree nodes are safe. Iterations are staged in the
shared directory, which truncates lineage and tolerates executor loss. Each iteration is released
once the next is materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow.operators.joins import Salts, choose_salts, salted_join, with_share
from gameflow.sources.scratch import restage, release, stage, stage_result

_STEPS_PER_STAGE = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns. Edges are rewired with the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), until each component is a star.
    Even for a long chain, the iteration count is roughly logarithmic in its length.
    """
    links = edges.toDF("a", "b").filter("a != b")
    links = stage(
        links.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(links):
        links = restage(restage(links, _large_star), _small_star)
    return links.selectExpr("high AS node", "low AS root")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the weighted PageRank ``score`` and ``in_degree`` of each ``node``.

    ``edges`` has a ``source``, a ``target`` and a positive ``weight``. A dangling node (no outgoing
    edges) distributes its score over all nodes. Scores sum to 1, and their total error is at most
    about ``tolerance``.

    The scores are proportional to the masses that solve ``mass = 1 + inflow``. Iterating that
    equation needs no global sum, so several iterations run as one job.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    links = stage_result(
        nodes.sparkSession, lambda: _build_weighted_edges(nodes, edges, damping)
    )
    initial_masses = links.filter("rate IS NULL").selectExpr("node", "1D AS mass")
    salts = choose_salts(links, initial_masses, "node")
    masses = stage(_propagate_mass(initial_masses, links, salts))
    while True:
        node_count, total_mass, net_delta, abs_delta = masses.selectExpr(
            "count(*)", "sum(mass)", "sum(mass - before)", "sum(abs(mass - before))"
        ).first()
        if not node_count or abs_delta * damping <= tolerance * total_mass * (
            1 - damping
        ):
            release(links)
            return masses.select(
                "node", (F.col("mass") / total_mass).alias("score"), "in_degree"
            )
        # At convergence, the mass lost in each iteration equals the mass injected.
        # Rescaling to that balance removes the slowest-decaying component of the error.
        scale = node_count / (node_count - net_delta)
        initial_masses = masses.select(
            "node", (1 + (F.col("mass") - 1) * scale).alias("mass")
        )
        previous_masses = masses
        masses = stage(_propagate_mass(initial_masses, links, salts))
        release(previous_masses)


def _build_weighted_edges(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    weighted_edges = with_share(edges, "weight", "source").selectExpr(
        "source AS node", "target", f"{damping}D * share AS rate"
    )
    # Add a self-loop with a null rate so that no node is dropped between iterations.
    return weighted_edges.union(nodes.selectExpr("node", "node", "NULL"))


def _propagate_mass(masses: DataFrame, links: DataFrame, salts: Salts) -> DataFrame:
    """Run several iterations and return each node's ``mass`` and its prior value, ``before``."""
    for _ in range(_STEPS_PER_STAGE):
        masses = (
            salted_join(
                links, masses.select("node", "mass"), "node", how="inner", salts=salts
            )
            .groupBy("target")
            .agg(
                F.expr("1 + coalesce(sum(mass * rate), 0) AS mass"),
                F.expr("max(mass) FILTER (WHERE rate IS NULL) AS before"),
                F.expr("count(rate) AS in_degree"),
            )
            .withColumnRenamed("target", "node")
        )
    return masses


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.expr("min(low) AS lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    return salted_join(links, min_neighbours, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(links, _min_neighbours(links), "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS is_inner")
    )
    return degrees.filter("is_inner").isEmpty()

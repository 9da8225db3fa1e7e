"""Test connected components and PageRank against reference implementations."""

import random

import numpy as np
import pytest

from gameflow.operators.graphs import connected_components, page_rank
from gameflow.plans import guilds, guilds_sql
from tests.support import assert_same_rows, make_df, run_sql, collect_tuples


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]


def assert_is_page_rank(ranked, nodes, edges):
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] = weight
    in_degrees = (weights > 0).sum(axis=1)
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))

    actual = sorted(collect_tuples(ranked), key=lambda row: nodes.index(row[0]))
    assert [(node, in_degree) for node, _, in_degree in actual] == list(
        zip(nodes, in_degrees)
    )
    assert np.abs([score for _, score, _ in actual] - scores).sum() < 1e-8


def test_connected_components_on_chain_star_and_random_edges(spark, stored_tables):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, spoke) for spoke in range(400, 600)],
        (999, 999),
    ]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(90)] * 2

    roots = connected_components(make_df(spark, edges, "a int, b int"))

    assert_same_rows(roots, reference_connected_components(edges))
    assert len(stored_tables()) == 1


@pytest.mark.parametrize(
    "edges",
    [[], [(0, 1, 1), (1, 0, 5), (2, 0, 1), (2, 3, 3), (4, 4, 2), (4, 2, 1)]],
    ids=["no edges", "a cycle, a dead end and a loop"],
)
def test_page_rank_matches_exact_solution(spark, stored_tables, edges):
    nodes = list(range(6))
    ranked = page_rank(
        make_df(spark, [(node,) for node in nodes], "node int"),
        make_df(spark, edges, "source int, target int, weight bigint"),
    )
    assert_is_page_rank(ranked, nodes, edges)
    assert len(stored_tables()) == 1


def test_guild_rank_matches_page_rank_of_guild_switches(spark, mixed_dir):
    names = [
        name for (name,) in collect_tuples(run_sql(guilds_sql.GUILD_NAMES, mixed_dir))
    ]
    flows = run_sql(guilds_sql.GUILD_SWITCH_FLOWS, mixed_dir)
    edges = collect_tuples(flows.select(["from_guild", "to_guild", "players"]))
    assert_is_page_rank(guilds.guild_rank(spark, mixed_dir), names, edges)

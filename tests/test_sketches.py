"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from gameflow.operators import sketches
from gameflow.plans import players, players_sql, requests, requests_sql
from tests.support import records, run_sql, settings, collect_tuples


def test_approx_active_players_is_within_tolerance_for_every_period(spark, mixed_dir):
    exact = {
        row[:3]: row[3]
        for row in collect_tuples(run_sql(players_sql.PLAYERS_BY_PERIOD, mixed_dir))
    }
    estimated = {
        row[:3]: row[3]
        for row in collect_tuples(players.approx_active_players(spark, mixed_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_daily_sketches_are_compact_and_mergeable(spark):
    actions = spark.range(600_000).selectExpr(
        "string(id % 250000) AS username", "timestamp_seconds(id % 3 * 86400) AS msg_ts"
    )
    daily = sketches.daily_player_sketches(actions)

    (overall,) = records(sketches.players_by_period(daily).filter("grain = 'all'"))

    assert overall["players"] == pytest.approx(250_000, rel=0.03)
    assert max(len(day["sketch"]) for day in records(daily)) < 17 * 1024


def test_idle_gap_percentiles_are_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact = dict(collect_tuples(run_sql(players_sql.IDLE_GAPS, data_dir)))

    estimates = collect_tuples(players.approx_idle_gap_quantiles(spark, data_dir))

    assert len(estimates) == 5 * len(exact)
    for event_type, percentile, count, seconds in estimates:
        gaps = exact[event_type]
        tolerance = 0.001 * count + 1
        assert count == len(gaps) and seconds in gaps
        rank = count * percentile / 100
        assert (
            bisect_left(gaps, seconds) + 1 - tolerance
            <= rank
            <= bisect_right(gaps, seconds) + tolerance
        )


def test_approx_heavy_clients_includes_frequent_and_excludes_rare_clients(
    spark, mixed_dir
):
    exact = {
        row[:2]: row[2:]
        for row in collect_tuples(run_sql(requests_sql.CLIENT_VOLUMES, mixed_dir))
    }

    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(requests.approx_heavy_clients(spark, mixed_dir))
    }

    assert {
        client for client, (count, total) in exact.items() if count >= total / 100
    } <= set(estimated)
    for client, (estimate, reported_total) in estimated.items():
        count, total = exact[client]
        assert reported_total == total
        assert count >= total / 200 >= abs(estimate - count)


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    df = spark.range(0, 400_000, numPartitions=7).selectExpr(
        """CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light'
                ELSE string(id) END AS client""",
        "string(NULL) AS unsent",
    )

    with settings(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    ):
        ((dimension, value, estimate, total),) = collect_tuples(
            sketches.find_heavy_hitters(df, df.columns)
        )

    assert (dimension, value, total) == ("client", "heavy", 400_000)
    assert estimate == pytest.approx(4000, abs=400)

"""Evaluate the models on held-out data against simple baselines."""

from collections import Counter, defaultdict
from itertools import pairwise

import pandas as pd
import pyarrow.parquet as pq
import pytest

from gameflow.models import recommendations
from gameflow.operators.events import read_guild_joins
from gameflow.plans import predictions, predictions_sql
from gameflow.plans.defaults import DUMP_TIME
from gameflow.sources.tables import topic_records
from tests.samples import record
from tests.support import (
    assert_same_rows,
    make_df,
    records,
    run_sql,
    collect_tuples,
    write_raw_tables,
)

SHARE_COLUMNS = ["sword_share", "potion_share", "shield_share", "join_share"]


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def past_dir(mixed_dir, tmp_path_factory):
    """Return a data directory with only the mixed dataset's topic records before the cutoff."""
    topic = records(pq.read_table(f"{mixed_dir}/topic_records.parquet"))
    pre_cutoff_rows = [
        tuple(row.values()) for row in topic if row["msg_ts"] < DUMP_TIME
    ]
    return write_raw_tables(
        tmp_path_factory.mktemp("past"), topic_records=pre_cutoff_rows
    )


def check_against_sql(result, statement, data_dir):
    expected = run_sql(statement, data_dir)
    actual = result.toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    return actual.to_pandas()


def area_under_roc(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def guilds_by_player(data_dir):
    train_guilds = defaultdict(set)
    test_guilds = defaultdict(set)
    for username, guild, is_test in collect_tuples(
        run_sql(predictions_sql.GUILDS_JOINED, data_dir)
    ):
        (test_guilds if is_test else train_guilds)[username].add(guild)
    return train_guilds, test_guilds


def check_suggestions(result, train_guilds):
    all_guilds = set().union(*train_guilds.values())
    recommended = defaultdict(set)
    for username, rows in (
        result.toArrow().to_pandas().sort_values("place").groupby("username")
    ):
        assert list(rows.place) == list(range(1, len(rows) + 1))
        assert rows.score.is_monotonic_decreasing and rows.guild_name.is_unique
        recommended[username] = set(rows.guild_name)
    assert recommended.keys() <= train_guilds.keys()
    for username, joined in train_guilds.items():
        assert recommended[username] <= all_guilds - joined
        assert len(recommended[username]) == min(5, len(all_guilds - joined))
    return recommended


def test_churn_auc_meets_idle_time_baseline(spark, large_dir):
    scored = predictions.churn_scores(spark, large_dir)
    players = check_against_sql(scored, predictions_sql.CHURN_LABELS, large_dir)

    assert players.score.between(0, 1).all()
    baseline_auc = area_under_roc(players.idle_seconds, players.churned)
    assert area_under_roc(players.score, players.churned) >= baseline_auc - 0.01


def test_churn_scores_do_not_leak_future_data(spark, mixed_dir, past_dir):
    full_data_scores, pre_cutoff_scores = [
        dict(
            collect_tuples(
                predictions.churn_scores(spark, data_dir).select("username", "score")
            )
        )
        for data_dir in (mixed_dir, past_dir)
    ]
    assert full_data_scores == pytest.approx(pre_cutoff_scores, abs=1e-6)


def test_next_item_accuracy_meets_repeat_purchase_baseline(spark, large_dir):
    predicted = predictions.next_item_prediction(spark, large_dir)
    purchases = check_against_sql(predicted, predictions_sql.LATER_PURCHASES, large_dir)

    assert purchases.probability.between(0, 1).all()
    baseline_accuracy = (purchases.previous_item == purchases.actual_item).mean()
    assert (
        purchases.predicted_item == purchases.actual_item
    ).mean() >= baseline_accuracy


def test_predicts_next_item_without_training_data(spark, tmp_path):
    purchase = {"event_type": "buy_item", "username": "ann", "item_type": "sword"}
    topic = [record(offset, 200_000, purchase) for offset in range(3)]
    data_dir = write_raw_tables(
        tmp_path, topic_records=topic, item_catalog=[("sword",)]
    )

    predicted = predictions.next_item_prediction(spark, data_dir)

    assert_same_rows(
        predicted.select("msg_offset", "predicted_item"), [(1, "sword"), (2, "sword")]
    )


def test_predicts_next_item_for_large_catalog(spark, tmp_path):
    items = [f"item {n}" for n in range(1000)]
    buyers = [(0, "ann"), (0, "bob"), (200_000, "cy")]
    purchases = [(seconds, name, item) for seconds, name in buyers for item in items]
    topic = [
        record(
            offset,
            seconds,
            {"event_type": "buy_item", "username": name, "item_type": item},
        )
        for offset, (seconds, name, item) in enumerate(purchases)
    ]
    data_dir = write_raw_tables(
        tmp_path, topic_records=topic, item_catalog=[(item,) for item in items]
    )

    predicted = predictions.next_item_prediction(spark, data_dir)

    assert_same_rows(
        predicted.select("previous_item", "predicted_item"), list(pairwise(items))
    )


def test_predicts_new_item_when_repeat_purchases_dominate(spark, tmp_path):
    histories = [(0, "ann", ["sword"] * 100), (200_000, "cy", ["sword", "potion"])]
    histories += [(0, f"novice {n}", ["sword", "potion"]) for n in range(40)]
    purchases = [
        (seconds, name, item) for seconds, name, items in histories for item in items
    ]
    topic = [
        record(
            offset,
            seconds,
            {"event_type": "buy_item", "username": name, "item_type": item},
        )
        for offset, (seconds, name, item) in enumerate(purchases)
    ]

    predicted = predictions.next_item_prediction(
        spark, write_raw_tables(tmp_path, topic_records=topic)
    )

    assert_same_rows(
        predicted.select("previous_item", "predicted_item"), [("sword", "potion")]
    )


def test_players_are_assigned_to_nearest_centroid(spark, large_dir):
    segmented = predictions.player_segments(spark, large_dir)
    players = check_against_sql(segmented, predictions_sql.ACTION_SHARES, large_dir)

    points = players[SHARE_COLUMNS]
    centroids = players.groupby("segment")[SHARE_COLUMNS].mean()
    distances = {
        segment: ((points - centroid) ** 2).sum(axis=1)
        for segment, centroid in centroids.iterrows()
    }
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (pd.DataFrame(distances).idxmin(axis=1) == players.segment).mean() >= 0.99


@pytest.mark.parametrize("rare_items", [[], ["potion"], ["potion", "shield", "rope"]])
def test_up_to_k_distinct_points_get_separate_segments(spark, tmp_path, rare_items):
    topic = [
        record(
            offset,
            0,
            {"event_type": "buy_item", "username": f"p{offset}", "item_type": item},
        )
        for offset, item in enumerate(["sword"] * 200 + rare_items)
    ]

    segmented = predictions.player_segments(
        spark, write_raw_tables(tmp_path, topic_records=topic)
    )

    points = segmented.select(*SHARE_COLUMNS, "segment").distinct()
    assert_same_rows(
        points.select("segment"), [(n,) for n in range(len(rare_items) + 1)]
    )


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    train_guilds, test_guilds = guilds_by_player(large_dir)
    recommended = check_suggestions(
        predictions.guild_recommendations(spark, large_dir), train_guilds
    )

    player_counts = Counter(
        guild for joined in train_guilds.values() for guild in joined
    )
    ranking = sorted(player_counts, key=lambda guild: (-player_counts[guild], guild))
    baseline = {
        name: {*[g for g in ranking if g not in joined][:5]}
        for name, joined in train_guilds.items()
    }

    def count_hits(candidates):
        return sum(
            bool(candidates[username] & test_guilds[username])
            for username in train_guilds
        )

    assert count_hits(recommended) > count_hits(baseline)


def test_recommendations_do_not_leak_future_data(
    spark, mixed_dir, past_dir, small_slices
):
    recommended = predictions.guild_recommendations(spark, mixed_dir)
    check_suggestions(recommended, guilds_by_player(mixed_dir)[0])
    assert_same_rows(recommended, predictions.guild_recommendations(spark, past_dir))


def test_recommendations_match_brute_force_top_k(spark, data_root):
    guild_joins = read_guild_joins(topic_records(spark, f"{data_root}/sf0.01"))
    memberships = recommendations.get_memberships(guild_joins)
    model = recommendations.train(memberships)
    affinities_df = model.affinities.select("guild_name", "related", "affinity")
    affinities = defaultdict(Counter)
    player_guilds = defaultdict(set)
    for guild, related, affinity in collect_tuples(affinities_df):
        affinities[related][guild] = affinity
    for username, guild, _ in collect_tuples(memberships):
        player_guilds[username].add(guild)
    popularity_rows = collect_tuples(model.popularity)

    recommended = (
        recommendations.recommend_guilds(model, memberships)
        .toArrow()
        .to_pandas()
        .sort_values("place")
    )

    for username, rows in recommended.groupby("username"):
        scores = [
            max(affinities[guild][joined] for joined in player_guilds[username])
            + 0.1 * popularity
            for guild, _, popularity, _ in popularity_rows
            if guild not in player_guilds[username]
        ]
        assert list(rows.score) == pytest.approx(sorted(scores, reverse=True)[:5])


def test_low_affinities_are_not_pruned(spark):
    rows = [
        (f"p{n}", guild, step)
        for n in range(150)
        for step, guild in enumerate(["hub", f"g{n}"])
    ]
    rows.append(("p0", "far", 2))
    memberships = make_df(
        spark, rows, "username string, guild_name string, step bigint"
    )

    for context_size, neighbour_count in [(1, 150), (2, 151)]:
        affinities = recommendations.train(memberships, context_size).affinities
        assert (
            affinities.where("guild_name = 'hub' AND affinity > 0").count()
            == neighbour_count
        )

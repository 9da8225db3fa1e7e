"""Test that running aggregates and joins stay correct and balanced when one key has a third of the rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gameflow.operators import joins
from gameflow.operators.joins import (
    join_as_of,
    salted_join,
    split_by_candidate_keys,
    with_membership_flag,
    with_share,
)
from gameflow.operators.ordered import greatest, latest, aggregate_preceding_rows, total
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    settings,
    collect_tuples,
)

ROWS = 60_000


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and timestamp."""
    return spark.range(0, ROWS, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 1000)) AS player",
        "timestamp_micros(IF(id % 3 = 0, 1, pmod(hash(id), 50))) AS ts",
        "id",
        "nullif(pmod(xxhash64(id), 7), 0) AS value",
    )


def test_aggregate_preceding_rows_matches_window_functions(lopsided, small_slices):
    aggregates = {
        "last": latest("value"),
        "sum": total("value"),
        "max": greatest("value"),
    }
    window = Window.partitionBy("player").orderBy("ts", "id")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = lopsided.select(
        "*",
        F.last("value", ignorenulls=True).over(window),
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.max("value").over(window),
    )
    assert_same_rows(
        aggregate_preceding_rows(lopsided, "player", ["ts", "id"], aggregates), expected
    )


def test_aggregate_preceding_rows_spreads_hot_key_across_partitions(
    spark, lopsided, small_slices
):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(spark, {"spark.sql.shuffle.partitions": 24, **no_coalesce_conf}):
        aggregated = aggregate_preceding_rows(
            lopsided, "player", ["ts", "id"], {"sum": total("value")}
        )
        partition_stats = collect_tuples(
            aggregated.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("sum"))
        )
    assert max(row_count for _, row_count, _ in partition_stats) < ROWS / 10


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(
    spark, lopsided, small_slices, no_broadcasts, how
):
    df = lopsided.filter("id < 9000")
    lookup = make_df(
        spark, zip([1, 1, 2, None, 9], "abcde"), "value bigint, label string"
    )
    assert_same_rows(
        salted_join(df, lookup, "value", how=how), df.join(lookup, "value", how)
    )


def assert_lookup_is_balanced(spark, df):
    player_counts = df.groupBy("player").count()
    with settings(
        spark, {"spark.sql.shuffle.partitions": 24, "spark.sql.adaptive.enabled": False}
    ):
        joined = salted_join(df, player_counts, "player")
        partition_counts = collect_tuples(
            joined.groupBy(F.spark_partition_id()).agg(F.count("count"))
        )
    assert sum(match_count for _, match_count in partition_counts) == ROWS
    assert max(match_count for _, match_count in partition_counts) < ROWS / 10


def test_salted_join_spreads_hot_key_across_partitions(
    spark, lopsided, small_slices, no_broadcasts
):
    assert_lookup_is_balanced(spark, lopsided)


def test_salted_join_spreads_duplicates_from_many_input_partitions(
    spark, small_slices, no_broadcasts
):
    player_expr = "IF(id % 3 = 0, 'copied', string(id)) AS player"
    assert_lookup_is_balanced(
        spark, spark.range(0, ROWS, numPartitions=48).selectExpr(player_expr)
    )


def test_aqe_handles_skew_in_unsalted_join_between_aggregations(spark, lopsided):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    first_ids = lopsided.groupBy("player").agg(F.min("id").alias("first"))
    with settings(spark, skew_join_conf):
        result = salted_join(lopsided, first_ids, "player", salts={}).groupBy("player")
        result = result.agg(F.count_if(F.col("id") > F.col("first")))
        assert dict(result.collect())["hot"] == ROWS / 3 - 1
    assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize("version_count", [0, 20, 400])
def test_as_of_join_selects_latest_preceding_version(
    spark, small_slices, version_count
):
    rng = random.Random(version_count)
    keys = ["a", "a", "b", "c", None]
    versions = [(rng.choice(keys), 2 * i, i % 5 or None) for i in range(version_count)]
    rows = [
        (rng.choice([*keys, "d"]), 2 * rng.randrange(-5, 405) + 1) for _ in range(500)
    ]

    joined = join_as_of(
        make_df(spark, rows, "key string, at int"),
        make_df(spark, versions, "key string, at int, owner int"),
        "key",
        ["at"],
    )

    def get_owner_as_of(key, ts):
        return [None, *[v[2] for v in versions if key and v[0] == key and v[1] < ts]][
            -1
        ]

    assert_same_rows(joined, [(*row, get_owner_as_of(*row)) for row in rows])


@pytest.mark.parametrize("member_count", [0, 3, 1000])
def test_membership_flag_is_correct_for_any_lookup_size(spark, member_count):
    values = [None, 0, 2, 2, 999, 1000]
    df = make_df(spark, [(value,) for value in values], "value bigint")

    flagged = with_membership_flag(df, "is_member", "value", spark.range(member_count))

    assert_same_rows(
        flagged, [(value, value in range(member_count)) for value in values]
    )


def test_candidate_split_has_no_false_negatives_and_few_false_positives(
    spark, lopsided, no_broadcasts
):
    candidates, non_candidates = split_by_candidate_keys(
        lopsided, spark.range(0, ROWS, 10), "id"
    )

    candidate_ids = {row_id for (row_id,) in collect_tuples(candidates.select("id"))}

    assert candidate_ids >= set(range(0, ROWS, 10)) and len(candidate_ids) < ROWS / 9
    assert len(candidate_ids) + non_candidates.count() == ROWS
    assert "SortMergeJoin" not in get_physical_plan(non_candidates)


def test_shares_are_computed_overall_or_per_group(spark):
    counts = make_df(spark, [("a", 1), ("a", 3), ("b", 4)], "kind string, n int")
    assert_same_rows(
        with_share(counts, "n").select("share"), [(0.125,), (0.375,), (0.5,)]
    )
    assert_same_rows(
        with_share(counts, "n", "kind").select("share"), [(0.25,), (0.75,), (1.0,)]
    )


@pytest.mark.parametrize("words", [1, 16])
def test_join_flag_is_exact_despite_hash_collisions(
    spark, monkeypatch, no_broadcasts, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    rows = [(key, f"row {key}") for key in [*range(600), 7, 7, None]]
    flags = {key: key % 3 == 0 for key in range(-50, 600) if key % 5}
    lookup = make_df(spark, flags.items(), "key bigint, flag boolean")

    joined = joins.join_flag(
        make_df(spark, rows, "key bigint, text string"), lookup, "key", "flag"
    )

    assert_same_rows(
        joined, [(key, text, flags[key]) for key, text in rows if key in flags]
    )

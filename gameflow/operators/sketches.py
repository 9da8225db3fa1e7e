"""Approximate aggregations using bounded-size sketches, for when an exact result isn't worth the shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow.functions.clock import utc_date
from gameflow.operators.ordered import greatest, aggregate_preceding_rows
from gameflow.schemas import EVENT_ORDER
from gameflow.session import shuffle_partitions

# 2**14 registers take 16 KiB and give a standard error of 0.8 percent.
_HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def daily_player_sketches(actions: DataFrame) -> DataFrame:
    """Return each day's action count and a mergeable HyperLogLog sketch of its players."""
    # Hash usernames first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("username"), _HLL_PRECISION)
    return actions.groupBy(utc_date("msg_ts").alias("day")).agg(
        F.count("*").alias("actions"), sketch.alias("sketch")
    )


def players_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct players per day, per week and overall by merging the daily sketches."""
    periods = "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL) AS (grain, period)"
    return (
        daily_sketches.selectExpr("*", periods)
        .groupBy("grain", "period")
        .agg(
            F.expr("coalesce(period, min(day)) AS period_start"),
            F.expr("sum(actions) AS actions"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS players"),
        )
        .drop("period")
    )


def idle_gap_quantiles(
    actions: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the idle gap, in whole seconds, before each type of action."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        aggregate_preceding_rows(
            actions, "username", EVENT_ORDER, {"previous_ts": greatest("msg_ts")}
        )
        .filter("previous_ts IS NOT NULL")
        .selectExpr(
            "event_type", "unix_seconds(msg_ts) - unix_seconds(previous_ts) AS gap"
        )
        .groupBy("event_type")
        .agg(
            F.count("*").alias("gaps"),
            F.percentile_approx("gap", fractions, _QUANTILE_ACCURACY).alias(
                "gap_seconds"
            ),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "event_type", "gaps", F.inline(F.arrays_zip("percentile", "gap_seconds"))
        )
        .select("event_type", "percentile", "gaps", "gap_seconds")
    )


def find_heavy_hitters(
    df: DataFrame, dimensions: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values with at least ``min_share`` of a string column, in one pass without shuffling rows.

    All values with that share are reported, and none with less than half of it. The error of a
    frequent-items sketch with ``n`` counters is under ``4 / n`` of the row count. Per-task sketches
    are merged in groups first, because a large input produces too many for a single task.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(64 / min_share)
    num_merge_groups = math.isqrt(shuffle_partitions(df.sparkSession))
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        df.unpivot([], list(dimensions), "dimension", "value")
        .filter("value IS NOT NULL")
        .withColumn("merge_group", F.spark_partition_id() % num_merge_groups)
        .groupBy("dimension", "merge_group")
        .agg(
            F.expr("count(*) AS total_rows"),
            F.expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
        )
        .groupBy("dimension")
        .agg(
            F.expr("sum(total_rows) AS total_rows"), F.expr(f"{top_k_expr} AS leaders")
        )
        .selectExpr(
            "dimension",
            "inline(leaders) AS (client_value, estimated_rows)",
            "total_rows",
        )
        .filter(f"estimated_rows >= {0.75 * min_share}D * total_rows")
    )

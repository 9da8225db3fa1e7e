"""Reports over the outcomes of a replay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow import game
from gameflow.functions.clock import truncate_to_second, utc_date, utc_text, utc_week
from gameflow.functions.text import map_lookup
from gameflow.operators.expiry import DAY_WRAP_RULE, INTENDED_RULE, IdleTimeoutRule
from gameflow.operators.joins import salted_join
from gameflow.operators.ordered import greatest, aggregate_preceding_rows, total
from gameflow.operators.replay import Attribution
from gameflow.operators.routing import (
    IS_BUY,
    IS_JOIN,
    IS_LOGIN,
    IS_PLAY,
    IS_SIGNUP,
    POSITION,
)
from gameflow.operators.store import Store, with_inventory_text
from gameflow.schemas import REQUEST_ORDER
from gameflow.session import shuffle_partitions
from gameflow.sources.scratch import stage

_IS_SUCCESS = "outcome = 'ok' AND username IS NOT NULL"
_SNAPSHOTS_PER_CHUNK = 256


def with_message(outcomes: DataFrame) -> DataFrame:
    """Add the server's response ``message``, which is null for the status page and unknown paths."""
    subject = F.expr(f"IF({IS_BUY}, path_arg, coalesce(username, ''))")
    success_message = F.replace(
        map_lookup("action", game.SUCCESS_MESSAGES), F.lit("%s"), subject
    )
    reason = map_lookup("outcome", game.FAILURE_MESSAGES)
    failure_message = F.concat_ws(
        " ", map_lookup("action", game.FAILURE_HEADINGS), reason
    )
    message = F.when(F.expr("outcome = 'ok'"), success_message).when(
        reason.isNotNull(), failure_message
    )
    return outcomes.withColumn("message", message)


def format_users(store: Store) -> DataFrame:
    """Format each user's last activity and inventory as text, and drop the password digest."""
    users = with_inventory_text(store.users_with_inventories()).drop("password_digest")
    return users.withColumn(
        "session_datetime", utc_text(truncate_to_second("last_active"))
    )


def inventory_counts(items: DataFrame) -> DataFrame:
    """Count items by player and item type. Unlike an item list, this stays small for any player."""
    return items.groupBy("username", "item_type").agg(
        F.expr("count(*) AS quantity"),
        F.expr("min(request_ts) AS first_bought_ts"),
        F.expr("max(request_ts) AS last_bought_ts"),
    )


def running_inventory(items: DataFrame) -> DataFrame:
    """Return a snapshot of the buyer's full inventory after each purchase in ``items``.

    Output size is quadratic in an account's purchase count, so the work is split across tasks.
    Purchases are numbered and grouped into chunks, and each chunk is replicated to itself and all
    later chunks. Each chunk then builds one item array and takes its snapshots as prefixes of it.
    """
    num_partitions = shuffle_partitions(items.sparkSession)
    numbered = aggregate_preceding_rows(
        items, "username", REQUEST_ORDER, {"earlier": total(F.lit(1))}
    )
    purchases = F.sort_array(
        F.collect_list(F.struct("earlier", "request_id", "item_type"))
    )
    chunk = F.expr(f"earlier DIV {_SNAPSHOTS_PER_CHUNK} AS chunk")
    chunks = stage(
        numbered.groupBy("username", chunk).agg(purchases.alias("purchases"))
    )
    last_chunks = (
        chunks.filter("chunk > 0")
        .groupBy("username")
        .agg(F.max("chunk").alias("last_chunk"))
    )
    snapshots = (
        salted_join(chunks, last_chunks, "username")
        .repartition(num_partitions, "username", "chunk")
        .selectExpr(
            "*", "explode(sequence(chunk, coalesce(last_chunk, 0))) AS receiver"
        )
        .repartition(num_partitions, "username", "receiver")
        .groupBy("username", "receiver")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(chunk, purchases.item_type items))) AS parts"
            ),
            F.expr("max_by(purchases, chunk) AS own"),
        )
        .selectExpr("username", "flatten(parts.items) AS items", "own")
        .selectExpr("username", "items", "inline(own)")
        .selectExpr(
            "request_id",
            "username",
            "item_type",
            "slice(items, 1, earlier + 1) inventory",
        )
    )
    return with_inventory_text(snapshots)


def outcome_rates(outcomes: DataFrame) -> DataFrame:
    """Count requests and players by day, action and outcome, with each outcome's share per action."""
    return (
        outcomes.groupBy(
            utc_date("request_ts").alias("request_date"), "action", "outcome"
        )
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count(DISTINCT username) AS players"),
        )
        .selectExpr(
            "*",
            "requests / sum(requests) OVER (PARTITION BY request_date, action) share",
        )
    )


def timeout_sweep(attribution: Attribution, timeouts: Sequence[int]) -> DataFrame:
    """Count accepted and rejected requests for each idle timeout in one pass over the log."""
    rules = {f"under_{timeout}": IdleTimeoutRule(timeout) for timeout in timeouts}
    metric_conditions = {
        "accepted_buys": f"{{}} = 'ok' AND {IS_BUY}",
        "accepted_joins": f"{{}} = 'ok' AND {IS_JOIN}",
        "expired": "{} = 'expired'",
        "not_in_stock": "{} = 'not_in_stock'",
    }
    player_counts = (
        attribution.compare(rules)
        .filter(f"{IS_PLAY} AND username IS NOT NULL")
        .groupBy("username")
        .agg(
            *[
                F.expr(
                    f"count_if({condition.format(outcome_col)}) AS {metric}_{outcome_col}"
                )
                for outcome_col in rules
                for metric, condition in metric_conditions.items()
            ]
        )
    )
    totals = [
        F.struct(
            F.lit(rule.limit_seconds).alias("timeout_seconds"),
            *[
                F.expr(f"coalesce(sum({metric}_{outcome_col}), 0) AS {metric}")
                for metric in metric_conditions
            ],
            F.expr(f"count_if(expired_{outcome_col} > 0) AS players_expired"),
        )
        for outcome_col, rule in rules.items()
    ]
    return player_counts.agg(F.array(*totals).alias("limits")).select(
        F.inline("limits")
    )


def day_wrap_comparison(attribution: Attribution) -> DataFrame:
    """Compare the outcome of each purchase and join under the day-wrap and intended rules."""
    comparison = attribution.compare(
        {"outcome": DAY_WRAP_RULE, "intended_outcome": INTENDED_RULE}
    )
    comparison = stage(
        comparison.filter(f"{IS_PLAY} OR outcome = 'ok'").drop("path_arg")
    )
    aggregates = {
        "last_success": greatest(F.expr("IF(outcome = 'ok', request_ts, NULL)"))
    }
    attributed_requests = comparison.filter("username IS NOT NULL")
    return (
        aggregate_preceding_rows(
            attributed_requests, "username", REQUEST_ORDER, aggregates, is_stored=True
        )
        .unionByName(comparison.filter("username IS NULL"), allowMissingColumns=True)
        .filter(IS_PLAY)
        .selectExpr(
            "request_id",
            "action",
            "username",
            "unix_seconds(request_ts) - unix_seconds(last_success) AS idle_seconds",
            "outcome",
            "intended_outcome",
        )
    )


def find_lockouts(outcomes: DataFrame) -> DataFrame:
    """Return each run of an account's expired requests, with the login that ended it, if any.

    A lockout's requests and closing login share a count of preceding logins, used as the group key.
    """
    requests = outcomes.filter(f"outcome = 'expired' OR {_IS_SUCCESS} AND {IS_LOGIN}")
    requests = requests.select("username", "action", *REQUEST_ORDER)
    aggregates = {"logins_before": total(F.expr(f"bigint({IS_LOGIN})"))}
    return (
        aggregate_preceding_rows(requests, "username", REQUEST_ORDER, aggregates)
        .groupBy("username", "logins_before")
        .agg(
            F.expr(f"min_by(request_id, {POSITION}) AS first_request_id"),
            F.expr("min(request_ts) AS start_ts"),
            F.expr(f"count_if({IS_BUY}) AS rejected_buys"),
            F.expr(f"count_if({IS_JOIN}) AS rejected_joins"),
            F.expr(f"min(request_ts) FILTER (WHERE {IS_LOGIN}) AS login_ts"),
        )
        .filter("rejected_buys + rejected_joins > 0")
        .select(
            "first_request_id",
            "username",
            "start_ts",
            "rejected_buys",
            "rejected_joins",
            "login_ts",
        )
    )


def signup_funnel(outcomes: DataFrame) -> DataFrame:
    """Count the accounts per signup day that bought, then joined a guild, then logged in again.

    The exact median uses a histogram of whole seconds, whose size is bounded by the time range.
    """
    requests = stage(
        outcomes.filter(_IS_SUCCESS).select("username", "action", *REQUEST_ORDER)
    )
    milestones = requests.groupBy("username").agg(
        F.expr(f"min(request_ts) FILTER (WHERE {IS_SIGNUP}) AS signup_ts"),
        F.expr(f"min(request_ts) FILTER (WHERE {IS_BUY}) AS first_buy_ts"),
        F.expr(f"min({POSITION}) FILTER (WHERE {IS_BUY}) AS first_buy"),
        F.expr(f"max({POSITION}) FILTER (WHERE {IS_LOGIN}) AS last_login"),
    )
    user_funnels = (
        salted_join(
            requests.filter(f"{IS_SIGNUP} OR {IS_JOIN}"), milestones, "username"
        )
        .groupBy(*milestones.columns)
        .agg(
            F.expr(
                f"min({POSITION}) FILTER (WHERE {POSITION} > first_buy) AS next_join"
            )
        )
    )
    histogram = user_funnels.groupBy(
        utc_date("signup_ts").alias("signup_date"),
        F.expr("unix_seconds(first_buy_ts) - unix_seconds(signup_ts) AS wait"),
    ).agg(
        F.expr("count(*) AS signups"),
        F.expr("count(first_buy) AS bought"),
        F.expr("count(next_join) AS then_joined"),
        F.expr("count_if(last_login > next_join) AS then_returned"),
    )
    reaches_median = """2 * sum(bought) OVER (PARTITION BY signup_date ORDER BY wait)
                        >= sum(bought) OVER (PARTITION BY signup_date) AS reaches_half"""
    funnel_stages = ["signups", "bought", "then_joined", "then_returned"]
    return (
        histogram.selectExpr("*", reaches_median)
        .groupBy("signup_date")
        .agg(
            *[F.sum(name).alias(name) for name in funnel_stages],
            F.expr("min(wait) FILTER (WHERE reaches_half) AS median_seconds_to_buy"),
        )
    )


def retention_cohorts(outcomes: DataFrame) -> DataFrame:
    """Compute weekly retention by signup cohort, counting accounts with a successful request.

    An account's first successful request is its signup, so week 0 contains the whole cohort.
    """
    active_weeks = outcomes.filter(_IS_SUCCESS).select(
        "username", utc_week("request_ts").alias("week")
    )
    return (
        active_weeks.distinct()
        .selectExpr("week", "min(week) OVER (PARTITION BY username) AS cohort_week")
        .groupBy(
            "cohort_week", F.expr("int(datediff(week, cohort_week) div 7) AS week_no")
        )
        .agg(F.expr("count(*) AS active_accounts"))
        .selectExpr(
            "cohort_week",
            "week_no",
            "max(active_accounts) OVER (PARTITION BY cohort_week) AS cohort_size",
            "active_accounts",
        )
        .selectExpr("*", "active_accounts / cohort_size AS retention")
    )

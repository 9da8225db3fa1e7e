"""Detect brute-force logins, scripted sessions and linked accounts in the request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow import game
from gameflow.functions.clock import MICROS_PER_SECOND, floor_to_multiple
from gameflow.functions.ordering import composite_sort_key_sql
from gameflow.operators.accounts import validate_auth_attempts
from gameflow.operators.graphs import connected_components
from gameflow.operators.joins import salted_join
from gameflow.operators.ordered import aggregate_preceding_rows, total
from gameflow.operators.spans import assign_run_numbers
from gameflow.schemas import REQUEST_ORDER
from gameflow.sources.scratch import stage


def failed_login_bursts(
    routed: DataFrame, max_gap_seconds: int = 300, min_failures: int = 5
) -> DataFrame:
    """Find bursts of failed logins per client IP and flag those with a successful login.

    A success from the same IP counts if it occurs during the burst or within the maximum gap after
    it. That interval is at least one time bucket long, so checking only the first and last success
    in each bucket is sufficient.
    """
    gap_micros = max_gap_seconds * MICROS_PER_SECOND
    logins = stage(
        validate_auth_attempts(routed, [game.LOGIN], "client_ip")
        .filter(
            "client_ip IS NOT NULL AND outcome IN ('ok', 'wrong_password', 'unknown_username')"
        )
        .withColumns(
            {"at": F.unix_micros("request_ts"), "ok": F.expr("outcome = 'ok'")}
        )
        .select("client_ip", "username", "at", "ok")
    ).withColumn("slot", floor_to_multiple(F.col("at"), gap_micros))
    buckets = logins.groupBy("client_ip", "slot", "ok").agg(
        F.expr("min(at) AS first_at"), F.expr("max(at) AS last_at")
    )
    burst_ids = assign_run_numbers(
        buckets.filter("NOT ok"),
        "burst",
        "client_ip",
        F.col("first_at"),
        F.col("last_at"),
        gap_micros,
    ).select("client_ip", "slot", "burst")
    bursts = (
        salted_join(logins.filter("NOT ok"), burst_ids, "client_ip", "slot")
        .groupBy("client_ip", "burst")
        .agg(
            F.expr("min(at) AS began"),
            F.expr("max(at) AS ended"),
            F.expr("count(*) AS failures"),
            F.expr("count(DISTINCT username) AS usernames"),
            F.expr(
                f"sequence(min(slot), max(slot) + {gap_micros}, {gap_micros}) AS slots"
            ),
        )
        .filter(f"failures >= {min_failures}")
        .withColumn("slot", F.explode("slots"))
    )
    in_interval = f"BETWEEN began AND ended + {gap_micros}"
    return (
        bursts.join(buckets.filter("ok"), ["client_ip", "slot"], "left")
        .groupBy(
            "client_ip",
            F.expr("timestamp_micros(began) AS start_ts"),
            F.expr("timestamp_micros(ended) AS end_ts"),
            "failures",
            "usernames",
        )
        .agg(
            F.expr(
                f"count_if(first_at {in_interval} OR last_at {in_interval}) > 0 AS got_in"
            )
        )
    )


def detect_scripted_sessions(
    requests: DataFrame, min_per_minute: int = 30
) -> DataFrame:
    """Compute each session's peak requests per minute and flag those that reach the threshold.

    Each request emits a +1 delta at its timestamp and a -1 delta a minute later. Unlike a sliding
    window, a running sum of these deltas has a cost that is independent of the request rate.
    """
    session_requests = requests.filter("session_id IS NOT NULL").select(
        "session_id", *REQUEST_ORDER
    )
    deltas = stage(session_requests.distinct()).selectExpr(
        "session_id",
        "request_id",
        f"""stack(2, unix_micros(request_ts), 1,
                     unix_micros(request_ts) + {60 * MICROS_PER_SECOND}, -1) AS (at, step)""",
    )
    order_cols = ["at", "step", "request_id"]
    return (
        aggregate_preceding_rows(
            deltas, "session_id", order_cols, {"others": total("step")}, is_stored=True
        )
        .filter("step = 1")
        .groupBy("session_id")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("max(others) + 1 AS peak_per_minute"),
            F.expr(
                f"timestamp_micros(min_by(at, {composite_sort_key_sql('-others', 'at')})) AS peak_ts"
            ),
        )
        .withColumn("is_scripted", F.col("peak_per_minute") >= min_per_minute)
    )


def linked_accounts(routed: DataFrame) -> DataFrame:
    """Group accounts into connected components based on shared signup and login IPs.

    The users of an IP are linked to its minimum username rather than pairwise, so a heavily shared
    IP such as a carrier gateway produces only one edge per user.
    """
    successes = validate_auth_attempts(
        routed, game.ACCOUNT_ACTIONS, "client_ip"
    ).filter("outcome = 'ok'")
    user_ips = stage(successes.select("username", "client_ip").distinct())
    non_null_ips = user_ips.filter("client_ip IS NOT NULL")
    first_users = non_null_ips.groupBy("client_ip").agg(
        F.expr("min(username) AS first_user")
    )
    edges = salted_join(non_null_ips, first_users, "client_ip").select(
        "username", "first_user"
    )
    components = connected_components(edges).toDF("username", "group_name")
    group_sizes = components.groupBy("group_name").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    groups = salted_join(components, group_sizes, "group_name").unionByName(
        group_sizes.withColumn("username", F.col("group_name"))
    )
    return (
        user_ips.groupBy("username")
        .agg(F.expr("count(client_ip) AS addresses"))
        .join(groups, "username", "left")
        .selectExpr(
            "username",
            "coalesce(group_name, username) AS group_name",
            "coalesce(group_size, 1) AS group_size",
            "addresses",
        )
    )

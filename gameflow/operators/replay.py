"""Replay a request log, validating each request against the state built by earlier requests.

The server processes requests sequentially. This module gets the same results in three batch steps:
find the accounts, attribute each request to its account, and check for expired sessions.

Every step tolerates duplicate requests, so deduplication runs last. A job that needs only a subset
of the requests, such as accepted purchases, then shuffles only that subset.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow import game
from gameflow.functions.clock import min_timestamp
from gameflow.operators.accounts import check_credentials, get_first_signups
from gameflow.operators.expiry import (
    INTENDED_RULE,
    REACHES_ACCOUNT_CONDITION,
    IdleTimeoutRule,
    check_expiry,
)
from gameflow.operators.joins import join_as_of, split_skewed_join, with_membership_flag
from gameflow.operators.ordered import greatest, aggregate_preceding_rows
from gameflow.operators.routing import IS_ACCOUNT_ACTION, IS_BUY, IS_JOIN, IS_PLAY
from gameflow.operators.store import Store
from gameflow.schemas import ARRIVAL_ORDER, REQUEST_ORDER
from gameflow.sources import tables
from gameflow.sources.scratch import stage

OUTCOMES_SCHEMA = """
    request_id bigint, request_ts timestamp, action string, path_arg string, username string,
    outcome string
"""

_REQUEST_COLUMNS = ("request_id", "request_ts", "action", "path_arg")
# Additional columns that a replay reads, each computed only for the actions that need it.
_NEEDED_COLUMNS = (
    f"IF({IS_PLAY}, session_id, NULL) AS session_id",
    f"IF({IS_ACCOUNT_ACTION}, username, NULL) AS username",
    f"IF({IS_ACCOUNT_ACTION}, password_digest, NULL) AS password_digest",
    "offered_session_id",
)
_MIN_REQUEST_ID = -(2**63)


@dataclass(frozen=True)
class Replay:
    """The result of applying requests to the initial store ``start``.

    ``outcomes`` has one row per request and follows ``OUTCOMES_SCHEMA``. ``signups`` holds the
    accounts created, and ``order`` lists the sort columns that define processing order. ``requests``
    is a materialized table of the routed requests, including any columns passed in ``keep``.
    """

    requests: DataFrame
    start: Store
    signups: DataFrame
    outcomes: DataFrame
    order: Sequence[str]

    def with_outcomes(self, outcomes: DataFrame) -> "Replay":
        """Return a copy with ``outcomes`` replaced, for example by a materialized version."""
        return replace(self, outcomes=outcomes)

    def users(self) -> DataFrame:
        """Return the state of every existing or new account after the last request."""
        new_users = self.signups.selectExpr(
            "username", "password_digest", "request_ts AS signup_ts"
        )
        all_users = self.start.users.unionByName(new_users, allowMissingColumns=True)
        return all_users.join(
            _aggregate_account_changes(self.outcomes), "username", "left"
        ).selectExpr(
            "username",
            "password_digest",
            "signup_ts",
            "coalesce(timestamp_seconds(unix_seconds(last_success)), last_active) AS last_active",
            "coalesce(last_join.path_arg, guild) AS guild",
            "coalesce(inventory_size, 0) + coalesce(bought, 0) AS inventory_size",
            "coalesce(rejected_actions, 0) + coalesce(rejected, 0) AS rejected_actions",
            "greatest(last_seen_ts, last_seen) AS last_seen_ts",
        )

    def issued_sessions(self) -> DataFrame:
        """Return the session ids issued during this replay, each with its latest owner."""
        latest_owner = F.max_by("username", F.struct(*self.order)).alias("username")
        return (
            self.signups.filter("session_id IS NOT NULL")
            .groupBy("session_id")
            .agg(latest_owner)
        )

    def bought_items(self) -> DataFrame:
        """Return the items added to inventories during this replay."""
        purchases = self.outcomes.filter(
            f"outcome = 'ok' AND username IS NOT NULL AND {IS_BUY}"
        )
        return purchases.selectExpr("username", *REQUEST_ORDER, "path_arg AS item_type")

    def end(self) -> Store:
        """Return the store after the last request."""
        new_sessions = self.issued_sessions()
        unchanged_sessions = self.start.sessions.join(
            new_sessions, "session_id", "left_anti"
        )
        items = self.start.items.unionByName(self.bought_items())
        return Store(self.users(), unchanged_sessions.unionByName(new_sessions), items)

    def save(self, output_dir: str) -> "Replay":
        """Write a new ``outcomes`` table and the final store; return a replay backed by that table."""
        saved = self.with_outcomes(tables.save(self.outcomes, f"{output_dir}/outcomes"))
        saved.end().save(output_dir)
        return saved


@dataclass(frozen=True)
class Attribution:
    """Requests attributed to accounts, with their outcomes before session expiry is applied.

    ``personal`` is a materialized table of signups, logins, purchases and guild joins. ``anonymous``
    holds the requests that involve no account. Both may contain duplicates.
    """

    requests: DataFrame
    start: Store
    signups: DataFrame
    personal: DataFrame
    anonymous: DataFrame
    order: Sequence[str]

    def compare(self, rules: Mapping[str, IdleTimeoutRule]) -> DataFrame:
        """Return one row per ``personal`` request, with an outcome column for each of ``rules``."""
        return check_expiry(self.personal, self.start.users, rules, self.order)

    def under(self, rule: IdleTimeoutRule) -> Replay:
        """Return the replay that results from expiring sessions according to ``rule``."""
        rules = {"outcome": rule}
        columns = self.anonymous.columns
        account_outcomes = check_expiry(
            self.personal, self.start.users, rules, self.order, columns
        )
        outcomes = account_outcomes.union(self.anonymous.distinct())
        return Replay(self.requests, self.start, self.signups, outcomes, self.order)


def replay(
    routed: DataFrame,
    catalog: DataFrame,
    start: Store | None = None,
    rule: IdleTimeoutRule = INTENDED_RULE,
    keep: Sequence[str] = (),
    is_stored: bool = False,
) -> Replay:
    """Apply requests in event-time order to ``start``, which defaults to an empty store."""
    return attribute_requests(
        routed, catalog, start, keep=keep, is_stored=is_stored
    ).under(rule)


def with_arrival_ts(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``arrival_ts``, each request's first delivery time, falling back to ``request_ts``."""
    first_arrivals = deliveries.groupBy("request_id").agg(
        F.min("arrival_ts").alias("arrival_ts")
    )
    joined_parts = split_skewed_join(requests, first_arrivals, "request_id")
    joined = reduce(lambda acc, part: acc.unionByName(part), joined_parts)
    return joined.withColumn("arrival_ts", F.coalesce("arrival_ts", "request_ts"))


def replay_as_arrived(
    routed: DataFrame,
    catalog: DataFrame,
    start: Store | None = None,
    rule: IdleTimeoutRule = INTENDED_RULE,
    is_stored: bool = False,
) -> Replay:
    """Apply requests in arrival order instead of event-time order.

    Requests are ordered by ``arrival_ts``, which duplicates must share, and then by id, or by id
    alone if that column is missing. Each account's watermark is the latest request time to reach it.
    A request older than the watermark gets the outcome ``late`` and has no effect. Accepted requests
    with the same account and timestamp are applied to the account's record in id order.
    """
    if "arrival_ts" not in routed.columns:
        routed = routed.withColumn("arrival_ts", F.timestamp_seconds(F.lit(0)))
    attribution = attribute_requests(
        routed, catalog, start, ARRIVAL_ORDER, is_stored=is_stored
    )
    watermarks = with_min_sort_keys(attribution.start.users, ARRIVAL_ORDER)
    watermarks = watermarks.selectExpr(
        "username", *ARRIVAL_ORDER, "last_seen_ts AS request_ts"
    )
    # Duplicates can't make each other late. Breaking ties by partition id lets a large group of
    # duplicates be split across slices.
    account_requests = attribution.personal.filter(REACHES_ACCOUNT_CONDITION)
    account_requests = account_requests.withColumn("part", F.spark_partition_id())
    timeline = account_requests.unionByName(watermarks, allowMissingColumns=True)
    aggregates = {"newest": greatest("request_ts")}
    flagged = (
        aggregate_preceding_rows(
            timeline, "username", [*ARRIVAL_ORDER, "part"], aggregates, is_stored=True
        )
        .filter("action IS NOT NULL")
        .withColumn("outcome", F.expr("IF(request_ts < newest, 'late', outcome)"))
        .drop("newest", "part")
        .unionByName(attribution.personal.filter(f"NOT ({REACHES_ACCOUNT_CONDITION})"))
    )
    return replace(attribution, personal=stage(flagged)).under(rule)


def attribute_requests(
    routed: DataFrame,
    catalog: DataFrame,
    start: Store | None = None,
    order: Sequence[str] = REQUEST_ORDER,
    keep: Sequence[str] = (),
    is_stored: bool = False,
) -> Attribution:
    """Attribute requests and run all checks except idle timeout, from ``start`` or an empty store.

    The requests are staged first, unless ``is_stored`` indicates they are read directly from a table.
    """
    start = start or Store.empty(routed.sparkSession)
    requests = routed.selectExpr(*_request_columns(order), *_NEEDED_COLUMNS, *keep)
    if not is_stored:
        requests = stage(requests)
    non_plays = requests.filter(f"NOT {IS_PLAY}").drop("session_id", *keep)
    signups = stage(
        get_first_signups(non_plays, order).join(start.users, "username", "left_anti")
    )

    stored_accounts = with_min_sort_keys(
        start.users.select("username", "password_digest"), order
    )
    accounts = signups.drop("session_id").unionByName(stored_accounts)
    auth_attempts = check_credentials(
        non_plays.filter(IS_ACCOUNT_ACTION), accounts, order
    )

    stored_sessions = with_min_sort_keys(start.sessions, order)
    sessions = signups.drop("password_digest").unionByName(stored_sessions)
    plays = _attribute_plays(requests.filter(IS_PLAY), catalog, sessions, order)

    anonymous = non_plays.filter(f"NOT {IS_ACCOUNT_ACTION}").selectExpr(
        *_REQUEST_COLUMNS,
        "string(NULL) AS username",
        f"IF(action = '{game.NO_ACTION}', 'not_found', 'ok') AS outcome",
    )
    personal = stage(plays.unionByName(auth_attempts.select(*plays.columns)))
    return Attribution(requests, start, signups, personal, anonymous, order)


def with_min_sort_keys(
    df: DataFrame, order: Sequence[str] = REQUEST_ORDER
) -> DataFrame:
    """Add sentinel timestamps and an id so stored rows sort before any request, including by ``order``."""
    min_timestamps = dict.fromkeys(["request_ts", order[0]], min_timestamp())
    return df.withColumns(min_timestamps | {"request_id": F.lit(_MIN_REQUEST_ID)})


def _request_columns(order: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*_REQUEST_COLUMNS, *order]))


def _attribute_plays(
    plays: DataFrame, catalog: DataFrame, sessions: DataFrame, order: Sequence[str]
) -> DataFrame:
    session_owners = sessions.select("session_id", *order, "username")
    columns = _request_columns(order)
    attributed = join_as_of(
        plays.select(*columns, "session_id"), session_owners, "session_id", order
    )
    return with_membership_flag(
        attributed, "is_stocked", "path_arg", catalog
    ).selectExpr(
        *columns,
        "username",
        f"""CASE WHEN session_id IS NULL THEN 'no_cookie'
                 WHEN username IS NULL THEN 'invalid_session'
                 WHEN {IS_BUY} AND NOT is_stocked THEN 'not_in_stock'
                 ELSE 'ok' END AS outcome""",
    )


def _aggregate_account_changes(outcomes: DataFrame) -> DataFrame:
    request_struct = "struct(request_ts, request_id, path_arg)"
    is_rejected = "outcome IN ('expired', 'not_in_stock')"
    is_accepted_join = f"outcome = 'ok' AND {IS_JOIN}"
    is_accepted_buy = f"outcome = 'ok' AND {IS_BUY}"
    return (
        outcomes.filter(f"username IS NOT NULL AND (outcome = 'ok' OR {is_rejected})")
        .groupBy("username")
        .agg(
            F.expr("max(request_ts) AS last_seen"),
            F.expr("max(request_ts) FILTER (WHERE outcome = 'ok') AS last_success"),
            F.expr(
                f"max({request_struct}) FILTER (WHERE {is_accepted_join}) AS last_join"
            ),
            F.expr(f"count_if({is_accepted_buy}) AS bought"),
            F.expr(f"count_if({is_rejected}) AS rejected"),
        )
    )

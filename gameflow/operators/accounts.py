"""Derive accounts and session ids from signup requests.

Passwords never change and only signups issue session ids. Unlike session expiry, both can
therefore be resolved for all requests at once with a single aggregation and a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow import game
from gameflow.operators.joins import join_as_of, salted_join
from gameflow.operators.ordered import latest, aggregate_preceding_rows
from gameflow.operators.routing import deduplicate_requests
from gameflow.schemas import REQUEST_ORDER
from gameflow.sources.scratch import stage


def get_first_signups(
    routed: DataFrame, order_cols: Sequence[str] = REQUEST_ORDER
) -> DataFrame:
    """Return one account per username, from its first signup with both a username and a password.

    The result contains ``username``, the signup's ``request_ts`` and ``request_id``, the
    ``password_digest``, and the issued ``session_id``, if any.
    """
    sort_fields = dict.fromkeys([*order_cols, *REQUEST_ORDER, "password_digest"])
    signup = F.struct(*sort_fields, F.col("offered_session_id").alias("session_id"))
    return (
        routed.filter(f"action = '{game.SIGNUP}'")
        .groupBy("username")
        .agg(F.min(F.when(F.isnotnull("password_digest"), signup)).alias("signup"))
        .filter("signup IS NOT NULL")
        .select("username", "signup.*")
    )


def check_credentials(
    attempts: DataFrame, accounts: DataFrame, order_cols: Sequence[str] = REQUEST_ORDER
) -> DataFrame:
    """Join signup and login attempts to their ``account`` on username and add the ``outcome``."""
    account_cols = [name for name in accounts.columns if name != "username"]
    account_lookup = accounts.select(
        "username", F.struct(*account_cols).alias("account")
    )
    attempt_key = f"struct({', '.join(order_cols)})"
    signup_key = f"struct({', '.join(f'account.{name}' for name in order_cols)})"
    outcome = f"""
        CASE WHEN username IS NULL THEN 'missing_username'
             WHEN password_digest IS NULL THEN 'missing_password'
             WHEN action = '{game.SIGNUP}' THEN IF({signup_key} = {attempt_key}, 'ok', 'username_exists')
             WHEN account IS NULL OR {signup_key} > {attempt_key} THEN 'unknown_username'
             WHEN account.password_digest = password_digest THEN 'ok'
             ELSE 'wrong_password' END"""
    return salted_join(attempts, account_lookup, "username").withColumn(
        "outcome", F.expr(outcome)
    )


def validate_auth_attempts(
    routed: DataFrame, actions: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return a full log's deduplicated signups or logins with their outcome and ``extra_cols``."""
    attempt_cols = ["username", "password_digest", "offered_session_id", *extra_cols]
    attempts = stage(
        deduplicate_requests(routed, [game.SIGNUP, *actions], *attempt_cols)
    )
    accounts = stage(get_first_signups(attempts))
    return check_credentials(attempts.filter(F.col("action").isin(*actions)), accounts)


def signup_outcomes(routed: DataFrame) -> DataFrame:
    """Return each signup's outcome, return code and issued session id."""
    return validate_auth_attempts(routed, [game.SIGNUP]).selectExpr(
        "request_id",
        "request_ts",
        "username",
        "outcome",
        f"IF(outcome = 'ok', '{game.SIGNUP_ACCEPTED}', '{game.SIGNUP_REFUSED}') AS return_code",
        "IF(outcome = 'ok', account.session_id, NULL) AS session_id",
    )


def login_outcomes(routed: DataFrame) -> DataFrame:
    """Return each login's outcome and the signup time of the account it was checked against."""
    return validate_auth_attempts(routed, [game.LOGIN]).selectExpr(
        "request_id",
        "request_ts",
        "username",
        "outcome",
        "IF(outcome IN ('ok', 'wrong_password'), account.request_ts, NULL) AS signup_ts",
    )


def get_latest_session_owners(accounts: DataFrame) -> DataFrame:
    """Return the latest owner of each session id. Id collisions resolve to the latest signup."""
    latest_signup = F.max(F.struct(*REQUEST_ORDER, "username"))
    return (
        accounts.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(latest_signup.alias("issue"), F.count("*").alias("times_issued"))
        .select("session_id", "issue.username", "issue.request_ts", "times_issued")
        .withColumnRenamed("request_ts", "created_ts")
    )


def resolve_sessions(routed: DataFrame) -> DataFrame:
    """Look up the session id's current and previous owner as of each purchase or guild join."""
    owners = stage(
        get_first_signups(routed)
        .filter("session_id IS NOT NULL")
        .drop("password_digest")
    )
    aggregates = {"previous_username": latest("username")}
    owners = aggregate_preceding_rows(
        owners, "session_id", REQUEST_ORDER, aggregates, is_stored=True
    )
    play_requests = deduplicate_requests(routed, game.PLAY_ACTIONS, "session_id")
    owner_history = owners.withColumn("issued_ts", F.col("request_ts"))
    return join_as_of(play_requests, owner_history, "session_id", REQUEST_ORDER).select(
        "request_id", "session_id", "username", "issued_ts", "previous_username"
    )

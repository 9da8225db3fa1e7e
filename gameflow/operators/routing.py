"""Parse raw API requests into actions, path arguments, credentials and session ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow import game
from gameflow.functions.http import (
    extract_encoded_param,
    percent_decode,
    extract_session_id,
    extract_url_path,
)
from gameflow.functions.ordering import composite_sort_key_sql
from gameflow.functions.text import prevent_inlining, password_digest

# API routes. Routes with an argument take exactly one additional path segment.
PLAIN_ROUTES = {
    "/": game.DEFAULT,
    "/login": game.LOGIN,
    "/signup": game.SIGNUP,
    "/status": game.STATUS,
}
ARGUMENT_ROUTES = {"/buy/": game.BUY, "/join_guild/": game.JOIN}

_ACTION = " ".join(
    [
        "CASE",
        *[
            f"""WHEN startswith(path, '{prefix}') AND path != '{prefix}'
                 AND NOT contains(substr(path, {len(prefix) + 1}), '/') THEN '{action}'"""
            for prefix, action in ARGUMENT_ROUTES.items()
        ],
        *[
            f"WHEN path = '{path}' THEN '{action}'"
            for path, action in PLAIN_ROUTES.items()
        ],
        f"ELSE '{game.NO_ACTION}' END",
    ]
)

# SQL predicates for routed requests.
IS_BUY = f"action = '{game.BUY}'"
IS_JOIN = f"action = '{game.JOIN}'"
IS_LOGIN = f"action = '{game.LOGIN}'"
IS_SIGNUP = f"action = '{game.SIGNUP}'"
IS_PLAY = f"action IN {game.PLAY_ACTIONS}"
IS_ACCOUNT_ACTION = f"action IN {game.ACCOUNT_ACTIONS}"

# SQL for a numeric sort key that puts requests in the order they are applied.
POSITION = composite_sort_key_sql("unix_micros(request_ts)", "request_id")


def with_action(requests: DataFrame) -> DataFrame:
    """Add the ``action`` and optional ``path_arg`` parsed from each row's ``url``."""
    return (
        requests.withColumn("path", extract_url_path("url"))
        .withColumn("action", prevent_inlining(F.expr(_ACTION)))
        .withColumn(
            "path_arg", F.expr(f"IF({IS_PLAY}, substring_index(path, '/', -1), NULL)")
        )
    )


def with_credentials(requests: DataFrame) -> DataFrame:
    """Add the ``username`` and ``password`` parsed from ``url``, and the ``password_digest``."""
    param_names = ("username", "password")
    return (
        requests.withColumns(
            {name: extract_encoded_param("url", name) for name in param_names}
        )
        .withColumns({name: percent_decode(F.col(name)) for name in param_names})
        .withColumn("password_digest", password_digest(*param_names))
    )


def with_session_id(requests: DataFrame) -> DataFrame:
    """Add the ``session_id`` parsed from each row's ``cookie``, if present."""
    return requests.withColumn("session_id", extract_session_id("cookie"))


def route(requests: DataFrame) -> DataFrame:
    """Add each request's action, path argument, credentials and session id.

    Spark prunes unused columns and computes the rest only for the actions that a job selects.
    Duplicates are retained; ``deduplicate_requests`` removes them once the rows are narrow.
    """
    return with_session_id(with_credentials(with_action(requests)))


def deduplicate_requests(
    routed: DataFrame, actions: Sequence[str], *columns: str
) -> DataFrame:
    """Return distinct requests for ``actions``, with their id, timestamp, action and ``columns``."""
    filtered = routed.filter(F.col("action").isin(*actions))
    return filtered.select("request_id", "request_ts", "action", *columns).distinct()


def describe_requests(requests: DataFrame) -> DataFrame:
    """Return distinct parsed requests, with a ``has_password`` flag in place of the password."""
    columns = ["request_id", "request_ts", "action", "path_arg", "username"]
    has_password = F.isnotnull("password").alias("has_password")
    return route(requests).select(*columns, has_password, "session_id").distinct()

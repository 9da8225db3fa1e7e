"""Session expiry checks for purchases and joins, based on time since the account's last success.

The rule is sequential: only a successful request keeps the session alive for the next one. It is
parallelized by bucketing time into slots no longer than the idle timeout. Once one request of an
account succeeds in a slot, the session stays alive for the rest of that slot. A few aggregates
therefore fully summarize a slot, regardless of its request count:

* ``first_try`` and ``last_try``, the first and last second at which a request could succeed;
* ``opened_at``, the position of the first signup or login, which needs no active session;
* ``first_play``, the first second at which a request requires an active session.

Only these summaries are sorted per account. They are filtered to the few slots in which a session
may have expired, then joined back to the requests to determine each outcome.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow import game
from gameflow.functions.clock import SECONDS_PER_DAY, floor_to_multiple
from gameflow.functions.folds import running_fold_sql
from gameflow.functions.ordering import composite_sort_key_sql
from gameflow.operators.joins import split_skewed_join
from gameflow.operators.routing import IS_ACCOUNT_ACTION, IS_PLAY
from gameflow.schemas import REQUEST_ORDER
from gameflow.sources.scratch import stage

# SQL predicate for requests that got far enough to access their account's state.
REACHES_ACCOUNT_CONDITION = "username IS NOT NULL AND outcome IN ('ok', 'not_in_stock')"

_CUMULATIVE_SLOTS_WINDOW = (
    "(PARTITION BY username ORDER BY slot ROWS UNBOUNDED PRECEDING)"
)
_PRECEDING_SLOTS_WINDOW = "(PARTITION BY username ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


@dataclass(frozen=True)
class IdleTimeoutRule:
    """A rule that expires a session after more than ``limit_seconds`` without a success.

    With ``forgets_days``, idle time is taken modulo one day, matching the game server's actual
    behaviour: a session that has been idle for 25 hours becomes valid again.
    """

    limit_seconds: int = game.IDLE_TIMEOUT_SECONDS
    forgets_days: bool = False

    def __post_init__(self) -> None:
        if self.limit_seconds < 0:
            raise ValueError("an idle limit cannot be negative")

    def allows(self, idle_seconds: str) -> str:
        """Return a SQL predicate for whether a session is still valid after ``idle_seconds``."""
        if self.forgets_days:
            idle_seconds = f"pmod({idle_seconds}, {SECONDS_PER_DAY})"
        return f"({idle_seconds} <= {self.limit_seconds})"


INTENDED_RULE = IdleTimeoutRule()
DAY_WRAP_RULE = IdleTimeoutRule(forgets_days=True)


def check_expiry(
    attributed_requests: DataFrame,
    stored_users: DataFrame,
    rules: Mapping[str, IdleTimeoutRule],
    order_cols: Sequence[str] = REQUEST_ORDER,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Set one outcome column for each of ``rules``, evaluating each rule independently.

    ``attributed_requests`` is a materialized table of requests with their ``username`` and their
    ``outcome`` assuming an active session. It may contain duplicates; the result is deduplicated
    and keeps ``columns`` (all columns by default). ``stored_users`` holds the existing accounts.
    Requests are ordered by ``order_cols``, a timestamp and an ID. In that order, ``request_ts``
    must be non-decreasing across the requests that reach the same account.
    """
    slot_seconds = max(1, min(rule.limit_seconds for rule in rules.values()))
    second, (ts_col, id_col) = F.unix_seconds("request_ts"), order_cols
    bucketed = attributed_requests.withColumn(
        "slot", floor_to_multiple(second, slot_seconds)
    )
    time_cols = {
        "second": second,
        "position": F.expr(composite_sort_key_sql(f"unix_micros({ts_col})", id_col)),
    }
    slots = _summarize_slots(
        bucketed.withColumns(time_cols).filter(REACHES_ACCOUNT_CONDITION), stored_users
    )
    candidate_slots = stage(_find_expiry_candidate_slots(slots, rules))
    outcome_cols = {
        name: F.expr(_outcome_sql(f"before_{name}", rule))
        for name, rule in rules.items()
    }
    # Duplicates have the same account and slot, so the join's shuffle also co-locates them.
    output_cols = dict.fromkeys(
        [*(columns or attributed_requests.columns), *rules, "slot"]
    )
    result_dfs = [
        df.withColumns(time_cols)
        .withColumns(outcome_cols)
        .select(*output_cols)
        .distinct()
        for df in split_skewed_join(bucketed, candidate_slots, "username", "slot")
    ]
    return reduce(lambda acc, df: acc.union(df), result_dfs).drop("slot")


def _summarize_slots(requests: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Aggregate by account and slot. Stored accounts also get a null slot, which sorts first."""
    slots = requests.groupBy("username", "slot").agg(
        F.expr("min(second) FILTER (WHERE outcome = 'ok') AS first_try"),
        F.expr("max(second) FILTER (WHERE outcome = 'ok') AS last_try"),
        F.expr(f"min(second) FILTER (WHERE {IS_PLAY}) AS first_play"),
        F.expr(f"min(second) FILTER (WHERE {IS_ACCOUNT_ACTION}) AS opened_second"),
        F.expr(f"min(IF({IS_ACCOUNT_ACTION}, position, NULL)) AS opened_at"),
    )
    initial_state = stored_users.selectExpr(
        "username", "unix_seconds(last_active) AS last_try"
    )
    opens_session = "(opened_second IS NOT NULL OR slot IS NULL)"
    return slots.unionByName(initial_state, allowMissingColumns=True).selectExpr(
        "*",
        f"{opens_session} AS opens",
        f"count_if({opens_session}) OVER {_CUMULATIVE_SLOTS_WINDOW} AS openings",
        f"bool_or(slot IS NULL) OVER {_CUMULATIVE_SLOTS_WINDOW} AS was_stored",
        f"first_try - last(last_try) IGNORE NULLS OVER {_PRECEDING_SLOTS_WINDOW} AS pause",
    )


def _find_expiry_candidate_slots(
    slots: DataFrame, rules: Mapping[str, IdleTimeoutRule]
) -> DataFrame:
    """Return the slots in which at least one rule may reject a request.

    For each rule, ``before_<name>`` holds the second of the account's last success before the slot.
    """
    for name, rule in rules.items():
        slots = _with_last_success(slots, f"after_{name}", rule)
    prior_success_exprs = [
        f"last(after_{name}) IGNORE NULLS OVER {_PRECEDING_SLOTS_WINDOW} AS before_{name}"
        for name in rules
    ]
    passes_all_rules = " AND ".join(
        _is_refreshed_sql("first_play", f"before_{name}", rule)
        for name, rule in rules.items()
    )
    output_cols = [
        "username",
        "slot",
        "first_try",
        "first_play",
        "opened_at",
        "was_stored",
    ]
    return (
        slots.selectExpr(*output_cols, "opened_second", *prior_success_exprs)
        .filter(
            f"first_play IS NOT NULL AND (first_play > opened_second OR {passes_all_rules}) IS NOT TRUE"
        )
        .drop("opened_second")
    )


def _with_last_success(
    slots: DataFrame, output_col: str, rule: IdleTimeoutRule
) -> DataFrame:
    """Add the second of the last success as of each slot's end. It may be null if unchanged."""
    if not rule.forgets_days:
        # Once an idle gap exceeds the timeout, no request succeeds until the next login.
        state_change = f"""CASE WHEN opens THEN true
                        WHEN first_try IS NOT NULL AND {rule.allows("pause")} IS NOT TRUE THEN false
                   END"""
        is_active = f"last({state_change}) IGNORE NULLS OVER {_CUMULATIVE_SLOTS_WINDOW}"
        return slots.withColumn(output_col, F.expr(f"IF({is_active}, last_try, NULL)"))
    # An expired session can become valid again, so fold the slots since each login in order. The
    # slot count is bounded by the time range, not by request volume. If the rule allows any part of
    # a slot, that part includes one of its ends, so checking the first and last attempt is enough.
    summary = F.struct("slot", *slots.drop("username", "slot").columns)
    sorted_slots = F.sort_array(F.collect_list(summary)).alias("run")
    sessions = slots.groupBy("username", "openings").agg(sorted_slots)
    has_success = f"{rule.allows('item.first_try - state')} OR {rule.allows('item.last_try - state')}"
    fold_expr = running_fold_sql(
        "run", f"IF(item.opens OR {has_success}, item.last_try, state)", "bigint"
    )
    explode_expr = f"inline(arrays_zip(run, {fold_expr})) AS (summary, {output_col})"
    return sessions.selectExpr("username", explode_expr).select(
        "username", "summary.*", output_col
    )


def _is_refreshed_sql(second: str, last_success: str, rule: IdleTimeoutRule) -> str:
    """Return a SQL predicate for whether the slot's first attempt has succeeded by ``second``."""
    return f"({second} >= first_try AND {rule.allows(f'first_try - {last_success}')})"


def _outcome_sql(last_success: str, rule: IdleTimeoutRule) -> str:
    """Return SQL for a request's outcome from its slot summary and the last success before it."""
    return f"""
        CASE WHEN first_play IS NULL OR NOT ({IS_PLAY} AND {REACHES_ACCOUNT_CONDITION})
               OR {rule.allows(f"second - {last_success}")}
               OR {_is_refreshed_sql("second", last_success, rule)}
               OR position > opened_at THEN outcome
             WHEN {last_success} IS NOT NULL THEN 'expired'
             WHEN was_stored THEN 'never_active'
             ELSE 'invalid_username' END"""

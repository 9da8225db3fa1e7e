"""Game state (users, sessions and items), and reports over a dump of that state."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow import game, schemas
from gameflow.functions.clock import timestamp_literal, parse_utc_text
from gameflow.functions.strict_json import with_json_object
from gameflow.functions.text import (
    join_with_commas,
    empty_string_array,
    password_digest,
    matching_labels,
    remove_nulls,
)
from gameflow.operators.expiry import DAY_WRAP_RULE, INTENDED_RULE, IdleTimeoutRule
from gameflow.operators.joins import choose_salts, salted_join, with_membership_flag
from gameflow.operators.routing import deduplicate_requests
from gameflow.session import run_concurrently
from gameflow.sources import tables
from gameflow.sources.scratch import stage

USERS_SCHEMA = """
    username string, password_digest binary, signup_ts timestamp, last_active timestamp,
    guild string, inventory_size bigint, rejected_actions bigint, last_seen_ts timestamp
"""
SESSIONS_SCHEMA = schemas.SESSION_RECORDS
ITEMS_SCHEMA = (
    "username string, request_ts timestamp, request_id bigint, item_type string"
)

_SCHEMAS = {"users": USERS_SCHEMA, "sessions": SESSIONS_SCHEMA, "items": ITEMS_SCHEMA}


@dataclass(frozen=True)
class Store:
    """The initial or final state of a replay. Contains no plaintext passwords.

    ``items`` has one row per owned item, along with its purchase request. This keeps row size
    bounded regardless of how many purchases an account makes.
    """

    users: DataFrame
    sessions: DataFrame
    items: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> "Store":
        """Create an empty store for a new game."""
        return cls(
            **{name: tables.empty(spark, schema) for name, schema in _SCHEMAS.items()}
        )

    @classmethod
    def from_dump(cls, users: DataFrame, sessions: DataFrame) -> "Store":
        """Build a store from the ``typed_users`` and sessions of a game server dump.

        A malformed record still reserves its username. Dumped items have a null timestamp, so they
        sort first, and their inventory position is used as the request id.
        """
        empty = cls.empty(users.sparkSession)
        with_size = users.withColumn("inventory_size", F.array_size("inventory"))
        items = users.selectExpr(
            "username", "posexplode(inventory) AS (request_id, item_type)"
        )
        return cls(
            empty.users.unionByName(
                with_size.drop("is_valid", "inventory"), allowMissingColumns=True
            ),
            sessions,
            empty.items.unionByName(items, allowMissingColumns=True),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Store":
        """Load a store that ``save`` wrote to ``folder``."""
        readers = {name: spark.read.schema(schema) for name, schema in _SCHEMAS.items()}
        return cls(
            **{
                name: reader.parquet(f"{folder}/{name}")
                for name, reader in readers.items()
            }
        )

    def save(self, folder: str) -> None:
        """Write ``users``, ``sessions`` and ``items`` as new Parquet tables in ``folder``."""
        named_dfs = vars(self).items()
        writes = [
            partial(df.write.parquet, f"{folder}/{name}") for name, df in named_dfs
        ]
        run_concurrently(self.users.sparkSession, writes)

    def inventories(self) -> DataFrame:
        """Collect each owner's items into an ``inventory`` array, for outputs that require one."""
        sorted_items = F.sort_array(
            F.collect_list(F.struct(*schemas.REQUEST_ORDER, "item_type"))
        )
        return self.items.groupBy("username").agg(
            sorted_items["item_type"].alias("inventory")
        )

    def users_with_inventories(self) -> DataFrame:
        """Return all users with an ``inventory`` array column."""
        joined = self.users.join(self.inventories(), "username", "left")
        return joined.withColumn(
            "inventory", F.coalesce("inventory", empty_string_array())
        )


def typed_users(user_records: DataFrame) -> DataFrame:
    """Parse a dump's JSON user records. Non-objects are flagged invalid and treated as empty."""
    parsed = with_json_object(
        user_records, "info", F.col("user_info"), schemas.USER_INFO
    )
    return parsed.select(
        "username",
        F.isnotnull("info").alias("is_valid"),
        password_digest("username", "info.password").alias("password_digest"),
        parse_utc_text(F.col("info.session_datetime")).alias("last_active"),
        "info.guild",
        F.coalesce(remove_nulls(F.col("info.inventory")), empty_string_array()).alias(
            "inventory"
        ),
    )


def with_inventory_text(df: DataFrame) -> DataFrame:
    """Convert the ``inventory`` array to a comma-separated string and add ``inventory_size``."""
    size = F.array_size("inventory").cast("bigint")
    return df.withColumns(
        {"inventory": join_with_commas("inventory"), "inventory_size": size}
    )


def status_report(users: DataFrame, sessions: DataFrame, as_of: datetime) -> DataFrame:
    """List all users, and each session's status at ``as_of`` under both idle timeout rules.

    ``users`` is either a dump's ``typed_users`` or a store's ``users_with_inventories``.
    """
    inventory = join_with_commas("inventory").alias("inventory")
    users = users.select("username", "last_active", inventory, "guild")
    idle_seconds = F.unix_seconds(timestamp_literal(as_of)) - F.unix_seconds(
        "last_active"
    )
    sessions = salted_join(sessions, users, "username").withColumn("idle", idle_seconds)
    session_rows = sessions.selectExpr(
        "'session' AS section",
        "session_id AS entry_key",
        *users.columns,
        f"IF({INTENDED_RULE.allows('idle')}, 'active', 'inactive') AS status",
        f"IF({DAY_WRAP_RULE.allows('idle')}, 'active', 'inactive') AS status_day_wrap",
    )
    user_rows = users.selectExpr("'user' AS section", "username AS entry_key", "*")
    return user_rows.unionByName(session_rows, allowMissingColumns=True)


def validate_against_store(
    store: Store,
    routed: DataFrame,
    catalog: DataFrame,
    rule: IdleTimeoutRule = INTENDED_RULE,
) -> DataFrame:
    """Validate each purchase and guild join independently against a read-only store snapshot."""
    users = store.users.selectExpr("username", "last_active", "true AS has_record")
    owners = stage(salted_join(store.sessions, users, "username"))
    actions = deduplicate_requests(routed, game.PLAY_ACTIONS, "path_arg", "session_id")
    actions = with_membership_flag(actions, "is_stocked", "path_arg", catalog)
    return (
        salted_join(
            actions,
            owners,
            "session_id",
            salts=choose_salts(routed, owners, "session_id"),
        )
        .selectExpr(
            "*", "unix_seconds(request_ts) - unix_seconds(last_active) AS idle_seconds"
        )
        .selectExpr(
            "request_id",
            "action",
            "username",
            "idle_seconds",
            f"""CASE WHEN session_id IS NULL THEN 'no_cookie'
                     WHEN username IS NULL THEN 'invalid_session'
                     WHEN has_record IS NULL THEN 'invalid_username'
                     WHEN last_active IS NULL THEN 'never_active'
                     WHEN NOT {rule.allows("idle_seconds")} THEN 'expired'
                     WHEN action = '{game.BUY}' AND NOT is_stocked THEN 'not_in_stock'
                     ELSE 'ok' END AS outcome""",
        )
    )


def find_integrity_violations(
    users: DataFrame, sessions: DataFrame, dumped_at: datetime
) -> DataFrame:
    """Return one row per ``problem`` and ``entry_key`` in a dump's ``typed_users`` and sessions."""
    orphans = salted_join(
        sessions, users.select("username"), "username", how="left_anti"
    )
    session_counts = sessions.groupBy("username").agg(F.count("*").alias("sessions"))
    checks = {
        "no_session": "sessions IS NULL",
        "many_sessions": "sessions > 1",
        "unreadable_record": "NOT is_valid",
        "never_active": "is_valid AND last_active IS NULL",
        "future_activity": "last_active > dumped_at",
        # Users and sessions share a keyspace, and the server treats all-digit keys as session ids.
        "digit_username": r"username RLIKE r'^[0-9]+\z'",
    }
    return (
        users.join(session_counts, "username", "left")
        .withColumn("dumped_at", timestamp_literal(dumped_at))
        .select(
            F.explode(matching_labels(checks)).alias("problem"),
            F.expr("username AS entry_key"),
        )
        .unionByName(
            orphans.selectExpr("'orphan_session' AS problem", "session_id AS entry_key")
        )
    )

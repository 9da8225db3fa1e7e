"""Recover the game store's user and session tables from a raw keyspace dump or from the topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow import game, schemas
from gameflow.functions.clock import truncate_to_second, parse_utc_text, utc_text
from gameflow.functions.strict_json import with_json_object
from gameflow.functions.text import join_with_commas, empty_string_array
from gameflow.operators import events
from gameflow.operators.joins import join_as_of, salted_join
from gameflow.operators.routing import with_session_id
from gameflow.operators.store import typed_users
from gameflow.schemas import EVENT_ORDER
from gameflow.sources import tables
from gameflow.sources.scratch import stage

# SQL expression: the server shares one keyspace, and treats all-digit keys as sessions, not users.
_SERVER_KIND = r"IF(entry_key RLIKE r'\A[0-9]+\z', 'session', 'user')"


@dataclass(frozen=True)
class Dump:
    """Tables that conform to ``schemas.USER_RECORDS`` and ``schemas.SESSION_RECORDS``."""

    users: DataFrame
    sessions: DataFrame

    def save(self, folder: str) -> "Dump":
        """Write users and sessions to ``folder`` as new raw tables that any dump job can read."""
        return Dump(
            tables.save(self.users, f"{folder}/user_records.parquet"),
            tables.save(self.sessions, f"{folder}/session_records.parquet"),
        )


def split_entries(entries: DataFrame) -> Dump:
    """Split ``entry_key``/``entry_value`` rows into users and sessions without dropping any.

    Unlike the server, this classifies an all-digit key as a user if its value is a record with a
    password. Values are parsed only for all-digit keys.
    """
    value = F.expr(f"IF({_SERVER_KIND} = 'session', entry_value, NULL)")
    parsed = with_json_object(
        entries, "info", value, schemas.select_fields(schemas.USER_INFO, ["password"])
    )
    is_user = F.expr(f"{_SERVER_KIND} = 'user' OR info.password IS NOT NULL")
    return Dump(
        parsed.filter(is_user).selectExpr(
            "entry_key AS username", "entry_value AS user_info"
        ),
        parsed.filter(~is_user).selectExpr(
            "entry_key AS session_id", "entry_value AS username"
        ),
    )


def describe_split(dump: Dump) -> DataFrame:
    """Return each entry with its server-inferred kind, actual kind and associated user record."""
    users = typed_users(dump.users).select(
        "username",
        F.expr("IF(is_valid, 'ok', 'unreadable') AS record_state"),
        *("last_active", "guild"),
        F.when(F.col("is_valid"), join_with_commas("inventory")).alias("inventory"),
    )
    users = stage(users)
    sessions = salted_join(dump.sessions, users, "username").fillna(
        {"record_state": "missing"}
    )
    entries = users.selectExpr("username AS entry_key", "'user' AS kind", "*").union(
        sessions.selectExpr("session_id", "'session'", *users.columns)
    )
    kind_exprs = (f"{_SERVER_KIND} AS server_kind", "kind")
    return entries.selectExpr("entry_key", *kind_exprs, *users.columns)


def restore(records: DataFrame) -> tuple[Dump, DataFrame]:
    """Rebuild the store from topic events, and return it with the logins that match no user.

    Purchases and guild joins include a username, which links their cookie's session id to a player.
    Logins have no username, so each is attributed to the last player who used its session id.
    Passwords can be recovered only from login events.
    """
    fields = ("username", "cookie", "inventory", "guild_name", "info_password")
    parsed = events.read_events(
        records, *fields, types=[*game.PLAY_ACTIONS, game.LOGIN]
    )
    parsed = stage(with_session_id(parsed).drop("cookie"))
    is_login = F.col("event_type") == game.LOGIN
    actions = parsed.filter(~is_login & F.isnotnull("username")).drop("info_password")
    owners = actions.filter("session_id IS NOT NULL").select(
        "session_id", *EVENT_ORDER, "username"
    )
    logins = parsed.filter(is_login).select(*EVENT_ORDER, "session_id", "info_password")
    logins = stage(join_as_of(logins, owners, "session_id", EVENT_ORDER))

    sort_key = F.struct(*EVENT_ORDER)
    inventory = events.last_non_null(events.when_event_type(game.BUY, "inventory"))
    user_record = F.struct(
        F.min_by("info_password", F.when(F.isnotnull("info_password"), sort_key)).alias(
            "password"
        ),
        utc_text(truncate_to_second(F.max("msg_ts"))).alias("session_datetime"),
        F.coalesce(inventory, empty_string_array()).alias("inventory"),
        events.last_non_null(events.when_event_type(game.JOIN, "guild_name")).alias(
            "guild"
        ),
    )
    user_events = actions.unionByName(
        logins.filter("username IS NOT NULL"), allowMissingColumns=True
    )
    user_info = F.to_json(user_record, {"ignoreNullFields": "true"}).alias("user_info")
    dump = Dump(
        user_events.groupBy("username").agg(user_info),
        owners.groupBy("session_id").agg(
            F.max_by("username", sort_key).alias("username")
        ),
    )
    return dump, logins.filter("username IS NULL").select(*EVENT_ORDER, "session_id")


def describe_restored(dump: Dump) -> DataFrame:
    """Return all users and sessions, replacing each password with its SHA-256 hash."""
    users = with_json_object(
        dump.users, "info", F.col("user_info"), schemas.USER_INFO
    ).select(
        *(
            F.lit("user").alias("kind"),
            F.col("username").alias("entry_key"),
            "username",
        ),
        parse_utc_text(F.col("info.session_datetime")).alias("last_active"),
        "info.guild",
        join_with_commas("info.inventory").alias("inventory"),
        F.sha2("info.password", 256).alias("password_sha256"),
    )
    sessions = dump.sessions.selectExpr(
        "'session' AS kind", "session_id AS entry_key", "username"
    )
    return users.unionByName(sessions, allowMissingColumns=True)

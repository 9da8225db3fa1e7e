"""Reconcile stored users with topic events, and upsert changes into the user table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow import game
from gameflow.operators import events
from gameflow.schemas import EVENT_ORDER
from gameflow.sources import tables
from gameflow.sources.live_tables import KeyedTable
from gameflow.sources.scratch import stage

_POSITION_TYPE = "struct<msg_ts: timestamp, msg_partition: int, msg_offset: bigint>"
_SCHEMA = f"""
    username string, last_active timestamp, guild string, inventory array<string>,
    row_source string, guild_at {_POSITION_TYPE}, inventory_at {_POSITION_TYPE}
"""


def get_latest_reported_state(records: DataFrame) -> DataFrame:
    """Return each player's last activity, and latest inventory and guild with event positions."""
    state_columns = {
        "inventory": events.when_event_type(game.BUY, "inventory"),
        "guild": events.when_event_type(game.JOIN, "guild_name"),
    }
    position = F.struct(*EVENT_ORDER)
    return (
        events.read_player_actions(records, "inventory", "guild_name")
        .groupBy("username")
        .agg(
            F.expr("timestamp_seconds(unix_seconds(max(msg_ts))) AS last_active"),
            *[
                events.last_non_null(column).alias(name)
                for name, column in state_columns.items()
            ],
            *[
                F.max(F.when(column.isNotNull(), position)).alias(f"{name}_at")
                for name, column in state_columns.items()
            ],
        )
    )


def reconcile(users: DataFrame, records: DataFrame) -> DataFrame:
    """Compare typed user records with the latest topic state, returning a verdict per username."""
    stored = users.selectExpr(
        "username", "struct(is_valid, inventory, guild) AS stored"
    )
    reported = get_latest_reported_state(records).selectExpr(
        "username",
        "struct(coalesce(inventory, array()) AS inventory, guild) AS reported",
    )
    return stored.join(reported, "username", "full").selectExpr(
        "username",
        """CASE WHEN stored IS NULL THEN 'only_in_topic'
                WHEN reported IS NULL THEN 'only_in_store'
                WHEN NOT stored.is_valid THEN 'unreadable_record'
                WHEN stored.inventory != reported.inventory THEN 'inventory_differs'
                WHEN stored.guild IS DISTINCT FROM reported.guild THEN 'guild_differs'
                ELSE 'match' END AS verdict""",
        "bigint(array_size(stored.inventory)) AS store_items",
        "bigint(array_size(reported.inventory)) AS topic_items",
        "stored.guild AS store_guild",
        "reported.guild AS topic_guild",
    )


def open_user_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the user table at ``path``, which need not exist yet."""
    return KeyedTable(spark, path, _SCHEMA, ["username"])


def initialize(table: KeyedTable, users: DataFrame) -> None:
    """Seed a new table with a dump's typed users. No-op if the table is already initialized."""
    rows = users.selectExpr(
        "username", "last_active", "guild", "inventory", "'store' row_source"
    )
    empty = tables.empty(table.spark, _SCHEMA)
    table.begin_with(empty.unionByName(rows, allowMissingColumns=True))


def merge_events(table: KeyedTable, records: DataFrame) -> None:
    """Atomically upsert users from the purchases and guild joins in ``records``.

    Each value tracks the position of the event that set it and is overwritten only by a later
    event, so the merge is idempotent and tolerates out-of-order records.
    """
    changes = stage(get_latest_reported_state(records))
    stored = table.read(matching=changes.select("username"))

    def build_merge_expr(column: str, field: str) -> str:
        is_newer = f"change.{field}_at > stored.{field}_at OR stored.{field}_at IS NULL"
        return f"coalesce(IF({is_newer}, change.{column}, NULL), stored.{column})"

    joined = changes.alias("change").join(stored.alias("stored"), "username", "left")
    merged = joined.selectExpr(
        "username",
        "greatest(stored.last_active, change.last_active) AS last_active",
        f"{build_merge_expr('guild', 'guild')} AS guild",
        f"coalesce({build_merge_expr('inventory', 'inventory')}, array()) AS inventory",
        "IF(stored.row_source IN ('store', 'both'), 'both', 'topic') AS row_source",
        f"{build_merge_expr('guild_at', 'guild')} AS guild_at",
        f"{build_merge_expr('inventory_at', 'inventory')} AS inventory_at",
    )
    table.upsert(table.next_batch_id(), merged)

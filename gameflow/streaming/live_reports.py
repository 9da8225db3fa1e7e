"""Streaming reports over the event topic. Their results are independent of batch boundaries.

No report uses a watermark, so late records are never dropped and a bad timestamp cannot affect
other records. Each batch reads only the stored rows relevant to its keys and time range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow import game
from gameflow.functions.clock import (
    MICROS_PER_SECOND,
    floor_to_multiple,
    is_within,
    utc_hour,
)
from gameflow.functions.ordering import composite_sort_key_sql
from gameflow.operators import activity, events, guilds
from gameflow.operators.joins import salted_join
from gameflow.operators.purchases import purchases_after_joins
from gameflow.operators.routing import with_session_id
from gameflow.sources.live_tables import AppendTable, KeyedTable
from gameflow.sources.scratch import stage
from gameflow.streaming.runner import LiveJob, get_time_range_micros

_POSITION_SCHEMA = "msg_partition int, msg_offset bigint"


class HourlyPurchases(LiveJob):
    """Maintains ``counts``: purchases per item and event-time hour, including late records."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        schema = """
            window_start timestamp, item_type string, purchases bigint, last_purchase_ts timestamp
        """
        self.counts = KeyedTable(
            spark, f"{folder}/counts", schema, ["window_start", "item_type"]
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return events.read_events(source_df, "item_type", types=[game.BUY]).select(
            utc_hour("msg_ts").alias("window_start"),
            "item_type",
            F.expr("1L AS purchases"),
            F.expr("msg_ts AS last_purchase_ts"),
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        stored_df = self.counts.read(batch_id, matching=df.select("window_start"))
        union_df = df.selectExpr("*", "true AS is_new").unionByName(
            stored_df, allowMissingColumns=True
        )
        totals_df = union_df.groupBy(*self.counts.key).agg(
            F.expr("sum(purchases) AS purchases"),
            F.expr("max(last_purchase_ts) AS last_purchase_ts"),
            F.expr("bool_or(is_new) AS has_changed"),
        )
        self.counts.upsert(batch_id, totals_df.filter("has_changed"))


class DeduplicatedEvents(LiveJob):
    """Maintains ``events``: records deduplicated by timestamp and payload hash.

    Each batch is deduplicated by aggregation, which collapses large numbers of duplicates before
    the shuffle. The result is anti-joined with the stored events in the same time range.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        schema = (
            "msg_ts timestamp, value_sha256 string, event_type string, username string"
        )
        self.events = AppendTable(
            spark, f"{folder}/events", f"{schema}, {_POSITION_SCHEMA}"
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        events_df = events.read_events(source_df, "username", keep=["msg_value"])
        return events_df.withColumn("value_sha256", F.sha2("msg_value", 256)).drop(
            "msg_value"
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        dedup_keys = ["msg_ts", "value_sha256"]
        sort_key = composite_sort_key_sql("msg_partition", "msg_offset")
        deduped_df = df.groupBy(*dedup_keys, "event_type", "username").agg(
            F.expr("min(msg_partition) AS msg_partition"),
            F.expr(f"min_by(msg_offset, {sort_key}) AS msg_offset"),
        )
        min_ts, max_ts = get_time_range_micros(df, "msg_ts")
        stored_df = self.events.read(batch_id, min_ts).filter(
            is_within("msg_ts", min_ts, max_ts)
        )
        self.events.append(
            batch_id, deduped_df.join(stored_df, dedup_keys, "left_anti"), max_ts
        )


class GuildRoster(LiveJob):
    """Maintains ``roster``: each player's current guild. Older joins never overwrite newer ones."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        schema = "username string, guild_name string, joined_ts timestamp"
        self.roster = KeyedTable(spark, f"{folder}/roster", schema, ["username"])

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return guilds.get_current_guilds(events.read_guild_joins(source_df))

    def apply(self, df: DataFrame, batch_id: int) -> None:
        self.roster.upsert(batch_id, df)

    def sizes(self) -> DataFrame:
        """Return the current size of each guild that has members."""
        return guilds.guild_sizes(self.roster.read())


class PlaySessions(LiveJob):
    """Maintains ``sessions``: all play sessions, including open ones.

    Each batch is merged with the stored sessions that it could affect, and the result replaces
    them. An action may arrive arbitrarily late, and may merge two sessions into one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        schema = """
            username string, start_ts timestamp, end_ts timestamp, purchases bigint, joins bigint
        """
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", schema, ["username", "start_ts"]
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return events.read_player_actions(source_df).select(
            "username", "msg_ts", "event_type"
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        cutoff_sql = f"unix_seconds(min(msg_ts)) - {game.IDLE_TIMEOUT_SECONDS} AS reaches_back_to"
        min_ts, _ = get_time_range_micros(df, "msg_ts")
        # Safe to push down: a session's end_ts never decreases, so its later versions also match.
        is_recent = is_within(
            "end_ts", min_ts - (game.IDLE_TIMEOUT_SECONDS + 1) * MICROS_PER_SECOND
        )
        affected_df = stage(
            self.sessions.read(
                batch_id, matching=df.select("username"), lasting=is_recent
            )
            .join(df.groupBy("username").agg(F.expr(cutoff_sql)), "username")
            .filter("unix_seconds(end_ts) >= reaches_back_to")
            .drop("reaches_back_to")
        )
        spans_df = activity.build_session_spans(
            df, *activity.type_count_aggregates(*game.PLAY_ACTIONS)
        )
        merged_df = activity.merge_sessions(spans_df.unionByName(affected_df)).drop(
            "session_no"
        )
        self.sessions.upsert(batch_id, merged_df, removed=affected_df)


class PurchasesAfterJoins(LiveJob):
    """Maintains ``joins``: each guild join with the purchases made shortly after it.

    Actions are logged and bucketed into time slots of ``within_seconds``. A new action can only
    affect that player's guild joins in the same slot or the previous one, so only those are
    recomputed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within_seconds: int = 600
    ) -> None:
        super().__init__(spark)
        base_ddl = f"{_POSITION_SCHEMA}, username string, guild_name string"
        actions_ddl = f"{base_ddl}, msg_ts timestamp, event_type string"
        joins_ddl = f"{base_ddl}, joined_ts timestamp, purchases bigint, first_purchase_ts timestamp"
        self.joins = KeyedTable(
            spark, f"{folder}/joins", joins_ddl, ["msg_partition", "msg_offset"]
        )
        self._actions = AppendTable(spark, f"{folder}/actions", actions_ddl)
        self._within_seconds = within_seconds

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return events.read_player_actions(source_df, "guild_name")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        min_ts, max_ts = get_time_range_micros(df, "msg_ts")
        self._actions.append(batch_id, df, max_ts)
        slot_micros = max(1, self._within_seconds * MICROS_PER_SECOND)
        slot = floor_to_multiple(F.unix_micros("msg_ts"), slot_micros)
        slots_df = (
            df.selectExpr("*", "explode(array(-1L, 0L, 1L)) AS shift")
            .groupBy("username", (slot + F.col("shift") * slot_micros).alias("slot"))
            .agg(F.expr("min(shift) <= 0 AS has_changed"))
        )
        since = min_ts - 2 * slot_micros
        until = max_ts + 2 * slot_micros
        log_df = self._actions.read(batch_id + 1, since).filter(
            is_within("msg_ts", since, until)
        )
        actions_df = salted_join(
            log_df.withColumn("slot", slot), slots_df, "username", "slot", how="inner"
        )
        actions_df = actions_df.filter(f"has_changed OR event_type = '{game.BUY}'")
        self.joins.upsert(
            batch_id, purchases_after_joins(actions_df, self._within_seconds)
        )


class AttributedLogins(LiveJob):
    """Maintains ``logins``: login events, which lack a username, attributed by session cookie."""

    def __init__(self, spark: SparkSession, folder: str, sessions: DataFrame) -> None:
        super().__init__(spark)
        schema = (
            "msg_ts timestamp, session_id string, username string, attribution string"
        )
        self.logins = AppendTable(
            spark, f"{folder}/logins", f"{_POSITION_SCHEMA}, {schema}"
        )
        self._sessions = sessions

    def prepare(self, source_df: DataFrame) -> DataFrame:
        logins_df = events.read_events(source_df, "cookie", types=[game.LOGIN])
        return with_session_id(logins_df).drop("cookie", "event_type")

    def apply(self, df: DataFrame, batch_id: int) -> None:
        attribution = """CASE WHEN session_id IS NULL THEN 'no_cookie'
                              WHEN username IS NULL THEN 'unknown_session'
                              ELSE 'matched' END AS attribution"""
        enriched_df = salted_join(df, self._sessions, "session_id")
        self.logins.append(batch_id, enriched_df.selectExpr("*", attribution))

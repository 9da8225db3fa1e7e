"""Streaming request validation against state that is persisted between micro-batches.

The state is keyed by both username and session id, and requests may be heavily skewed toward one
account. Both rule out a per-key stateful operator. Instead, each batch is replayed from the stored
state of the affected accounts, and only those accounts are written back.
"""

from pyspark.sql import DataFrame, SparkSession

from gameflow.functions.clock import is_within
from gameflow.operators import publishing
from gameflow.operators.expiry import INTENDED_RULE, IdleTimeoutRule
from gameflow.operators.joins import salted_join
from gameflow.operators.replay import OUTCOMES_SCHEMA, Replay, replay, replay_as_arrived
from gameflow.operators.routing import route
from gameflow.operators.store import ITEMS_SCHEMA, SESSIONS_SCHEMA, USERS_SCHEMA, Store
from gameflow.session import run_concurrently
from gameflow.sources import files
from gameflow.sources.live_tables import AppendTable, KeyedTable
from gameflow.sources.scratch import stage
from gameflow.sources.topic import Topic
from gameflow.streaming.runner import LiveJob, get_time_range_micros

_REPLAYED_COLUMNS = (
    *("request_id", "request_ts", "action", "path_arg"),
    *("username", "password_digest", "session_id", "offered_session_id"),
)


class LiveStore:
    """The game state, stored as the ``users``, ``sessions`` and ``items`` tables in ``folder``.

    Version 0 holds the initial state, if any, and each batch writes the next version.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.users = KeyedTable(spark, f"{folder}/users", USERS_SCHEMA, ["username"])
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", SESSIONS_SCHEMA, ["session_id"]
        )
        self.items = KeyedTable(
            spark,
            f"{folder}/items",
            ITEMS_SCHEMA,
            ["username", "request_id"],
            only_inserts=True,
        )

    def begin_with(self, store: Store) -> None:
        """Initialize the tables from ``store``, skipping any that are already initialized."""
        self.users.begin_with(store.users)
        self.sessions.begin_with(store.sessions)
        self.items.begin_with(store.items)

    def read(self) -> Store:
        """Read the current game state."""
        return Store(self.users.read(), self.sessions.read(), self.items.read())

    def named_by(self, requests_df: DataFrame, before: int) -> Store:
        """Read the sessions and accounts that the requests refer to, before version ``before``."""
        if self.users.next_batch_id() == 0:
            return Store.empty(requests_df.sparkSession)
        sessions = stage(
            self.sessions.read(before, matching=requests_df.select("session_id"))
        )
        usernames = requests_df.select("username").unionByName(
            sessions.select("username")
        )
        users = stage(self.users.read(before, matching=usernames))
        return Store(
            users, sessions, self.items.read(before, matching=users.select("username"))
        )


class LiveGame(LiveJob):
    """Maintains the ``outcomes`` table and the game's ``store`` in ``folder``.

    If ``topic`` is given, an event is published to it for each accepted request. Requests are
    expected in event-time order across batches. For out-of-order input, ``as_arrived`` applies them
    in ``arrival_ts`` order, falling back to request id, and flags a request as late if its account
    has already advanced past its event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        topic: Topic | None = None,
        as_arrived: bool = False,
        rule: IdleTimeoutRule = INTENDED_RULE,
    ) -> None:
        super().__init__(spark)
        self.outcomes = AppendTable(spark, f"{folder}/outcomes", OUTCOMES_SCHEMA)
        self.store = LiveStore(spark, folder)
        self._catalog = catalog
        self._topic = topic
        self._producer = files.qualify_path(spark, folder)
        self._replay = replay_as_arrived if as_arrived else replay
        self._rule = rule

    def prepare(self, source_df: DataFrame) -> DataFrame:
        publish_columns = (
            ("password", *publishing.HEADER_COLUMNS) if self._topic else ()
        )
        arrival_columns = {"arrival_ts"}.intersection(source_df.columns)
        return route(source_df).select(
            *_REPLAYED_COLUMNS, *arrival_columns, *publish_columns
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        min_ts, max_ts = get_time_range_micros(df, "request_ts")
        # Duplicate requests share a timestamp, so only batches in this time range can contain one.
        seen_df = self.outcomes.read(version, min_ts).filter(
            is_within("request_ts", min_ts, max_ts)
        )
        # Find duplicates using only the ids. There are few, so dropping them needs no shuffle.
        id_dfs = [table_df.select("request_id") for table_df in (df, seen_df)]
        duplicates_df = stage(
            salted_join(*id_dfs, "request_id", how="left_semi").distinct()
        )
        all_new = duplicates_df.isEmpty()
        new_df = (
            df
            if all_new
            else salted_join(df, duplicates_df, "request_id", how="left_anti")
        )

        initial_state = self.store.named_by(df, before=version)
        replayed = self._replay(
            new_df, self._catalog, initial_state, self._rule, is_stored=all_new
        )
        replayed = replayed.with_outcomes(
            self.outcomes.append(version, replayed.outcomes, max_ts)
        )
        updates = [
            lambda: self.store.users.upsert(version, replayed.users()),
            lambda: self.store.sessions.upsert(version, replayed.issued_sessions()),
            lambda: self.store.items.upsert(version, replayed.bought_items()),
            lambda: self._publish(df, replayed, batch_id),
        ]
        run_concurrently(self.spark, updates)

    def _publish(self, requests_df: DataFrame, replayed: Replay, batch_id: int) -> None:
        if self._topic:
            records_df = publishing.build_event_records(
                requests_df, replayed, is_stored=True
            )
            self._topic.publish(records_df, self._producer, batch_id)

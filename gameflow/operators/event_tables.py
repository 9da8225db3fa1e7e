"""Destination tables for topic records. Each record is routed to exactly one table.

``select`` is stateless, so it works on both batch and streaming DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gameflow import game, schemas
from gameflow.functions.clock import utc_date, utc_text
from gameflow.functions.strict_json import with_json_object
from gameflow.functions.text import join_with_commas
from gameflow.operators.events import filter_events, with_parsed_event
from gameflow.sources import batch_folders, catalog

STORED_USER_INFO = schemas.select_fields(
    schemas.USER_INFO, ["password", "session_datetime", "inventory"]
)

# Supported schema layouts for table rewrites.
NARROW, WIDE = "narrow", "wide"


@dataclass(frozen=True)
class EventTable:
    """A table of the raw text, timestamp string and selected JSON fields for given event types.

    The wide layout adds ``wide_fields`` at the top level and ``wide_info_fields`` to ``user_info``.
    """

    name: str
    event_types: tuple[str, ...]
    fields: tuple[str, ...]
    info_fields: tuple[str, ...] = tuple(STORED_USER_INFO.names)
    wide_fields: tuple[str, ...] = ()
    wide_info_fields: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The table schema, in stored column order."""
        user_info = StructField(
            "user_info", schemas.select_fields(schemas.USER_INFO, self.info_fields)
        )
        parsed_fields = [
            user_info if name == "user_info" else schemas.EVENT[name]
            for name in self.fields
        ]
        return StructType(
            [*schemas.text_fields(["raw_event", "timestamp"]), *parsed_fields]
        )

    def wide(self) -> "EventTable":
        """Return the table definition for the wide layout."""
        info_fields = self.info_fields + self.wide_info_fields
        return EventTable(
            self.name, self.event_types, self.fields + self.wide_fields, info_fields
        )

    def rewritten_as(self, spark: SparkSession, folder: str) -> str | None:
        """Return the layout of the rewritten table in ``folder``, or None if it is not a rewrite."""
        batches = batch_folders.list_committed(spark, f"{folder}/{self.name}")
        return batches[0].tag if batches else None

    def as_stored(self, spark: SparkSession, folder: str) -> "EventTable":
        """Return the table definition matching the layout stored in ``folder``."""
        return self.wide() if self.rewritten_as(spark, folder) == WIDE else self

    def reread(self, df: DataFrame) -> DataFrame:
        """Reparse ``raw_event`` to convert rows from any layout to this table's layout."""
        event_schema = schemas.select_fields(self.schema, self.fields)
        parsed = with_json_object(df, "event", F.col("raw_event"), event_schema)
        return parsed.select("raw_event", "timestamp", "event.*")

    def select(self, records: DataFrame) -> DataFrame:
        """Filter topic records to this table's event types and project them to its schema."""
        events = filter_events(
            records, schemas.select_fields(self.schema, self.fields), self.event_types
        )
        return events.select(
            F.col("msg_value").cast("string").alias("raw_event"),
            utc_text("msg_ts").alias("timestamp"),
            "event.*",
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read this table's committed rows from ``folder``."""
        reader = spark.read.schema(self.schema)
        return reader.parquet(f"{folder}/{self.name}", recursiveFileLookup=True)

    def register(self, spark: SparkSession, folder: str) -> None:
        """Register the table stored in ``folder`` so it can be queried by name in SQL."""
        schema = self.as_stored(spark, folder).schema
        catalog.register(spark, self.name, f"{folder}/{self.name}", schema)

    def record_sizes(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the event date and source record size in bytes for each stored row."""
        return self.read(spark, folder).selectExpr(
            "CAST(`timestamp` AS date) AS event_date",
            "octet_length(raw_event) AS value_bytes",
        )


@dataclass(frozen=True)
class QuarantineTable:
    """A table of records not routed to any ``EventTable``, with raw bytes and rejection reason."""

    name: str
    schema = """
        msg_partition int, msg_offset bigint, msg_ts timestamp, reason string, event_type string,
        value_bytes bigint, msg_value binary
    """

    def select(self, records: DataFrame) -> DataFrame:
        """Select the unroutable topic records and label each with its rejection reason."""
        routed_types = [
            event_type for table in TYPED_TABLES for event_type in table.event_types
        ]
        event_type = F.col("event.event_type")
        return (
            with_parsed_event(
                records, schemas.select_fields(schemas.EVENT, ["event_type"])
            )
            .filter(event_type.isNull() | ~event_type.isin(routed_types))
            .selectExpr(
                "msg_partition",
                "msg_offset",
                "msg_ts",
                f"""CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
                         WHEN event IS NULL THEN 'unparsable'
                         WHEN event.event_type IS NULL THEN 'missing_type'
                         WHEN event.event_type = '{game.DEFAULT}' THEN 'default'
                         ELSE 'unknown_type' END AS reason""",
                "event.event_type",
                "coalesce(octet_length(msg_value), 0L) AS value_bytes",
                "msg_value",
            )
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read this table's committed rows from ``folder``."""
        return spark.read.schema(self.schema).parquet(f"{folder}/{self.name}")

    def record_sizes(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the event date and size in bytes of each quarantined record."""
        event_date = utc_date("msg_ts").alias("event_date")
        return self.read(spark, folder).select(event_date, "value_bytes")


StreamedTable = EventTable | QuarantineTable

# The JSON fields that each table stores, in column order.
_COMMON_FIELDS = ("Accept", "Host", "User-Agent", "event_type")
BUY_TABLE = EventTable(
    "events_buy",
    (game.BUY,),
    (*_COMMON_FIELDS, "username", "item_type", "Cookie", "item_quality", "user_info"),
    wide_fields=("inventory",),
)
GUILD_TABLE = EventTable(
    "events_guild", (game.JOIN,), (*_COMMON_FIELDS, "username", "Cookie", "guild_name")
)
USER_TABLE = EventTable(
    "events_user",
    game.ACCOUNT_ACTIONS,
    (*_COMMON_FIELDS, "user_info", "Cookie"),
    wide_fields=("return_code",),
    wide_info_fields=("guild",),
)
QUARANTINE = QuarantineTable("events_unrouted")

TYPED_TABLES = (BUY_TABLE, GUILD_TABLE, USER_TABLE)
ALL_TABLES = (*TYPED_TABLES, QUARANTINE)


def flatten_events(df: DataFrame) -> DataFrame:
    """Rename ``EventTable`` columns to their SQL names and flatten ``user_info`` into strings."""
    columns = []
    for name in df.columns:
        if name == "user_info":
            columns += [
                F.col("user_info.password").alias("info_password"),
                F.col("user_info.session_datetime").alias("info_session_datetime"),
                join_with_commas("user_info.inventory").alias("info_inventory"),
            ]
        else:
            columns.append(F.col(name).alias(catalog.to_sql_name(name)))
    return df.select(*columns)


def compute_row_stats(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the rows, distinct rows and raw bytes of an ``EventTable``.

    Grouping by digest avoids shuffling the raw events, which can be many kilobytes each.
    """
    digest_counts = df.groupBy(*group_cols, "timestamp", F.sha2("raw_event", 256)).agg(
        F.expr("count(*) AS copies"),
        F.expr("sum(octet_length(raw_event)) AS raw_bytes"),
    )
    return digest_counts.groupBy(*group_cols).agg(
        F.expr("coalesce(sum(copies), 0) AS row_count"),
        F.expr("count(*) AS distinct_rows"),
        F.expr("coalesce(sum(raw_bytes), 0) AS raw_bytes"),
    )

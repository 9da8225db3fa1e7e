"""Reading the JSON events on the topic."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gameflow import game, schemas
from gameflow.functions.strict_json import with_json_object
from gameflow.functions.text import join_with_commas, remove_nulls
from gameflow.operators.joins import salted_join
from gameflow.schemas import EVENT_ORDER
from gameflow.sources.scratch import stage

# Where each column is found in an event.
FIELD_PATHS = {
    "event_type": ("event_type",),
    "username": ("username",),
    "item_type": ("item_type",),
    "item_quality": ("item_quality",),
    "guild_name": ("guild_name",),
    "return_code": ("return_code",),
    "inventory": ("inventory",),
    **{column: (header,) for column, header in schemas.HEADER_NAMES.items()},
    "user_info": ("user_info",),
    "info_password": ("user_info", "password"),
    "info_session_datetime": ("user_info", "session_datetime"),
    "info_guild": ("user_info", "guild"),
    "info_inventory": ("user_info", "inventory"),
}
_POSITION_COLUMNS = ("msg_partition", "msg_offset", "msg_ts")


def value_text() -> Column:
    """A record's value as text; null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def with_parsed_event(records: DataFrame, schema: StructType) -> DataFrame:
    """Add the struct ``event``, which is null for a record that is not one JSON object."""
    return with_json_object(records, "event", value_text(), schema)


def filter_events(
    records: DataFrame, schema: StructType, types: Sequence[str] = ()
) -> DataFrame:
    """The records that are events, of one of ``types`` if any are given, with their ``event``."""
    if not types:
        return with_parsed_event(records, schema).filter("event IS NOT NULL")
    # A type is either spelled out in the text or hidden behind an escape. Searching for both is far
    # cheaper than parsing, and loses nothing. Nulls are replaced so that the scan does not skip
    # them, which would leave them out of a stream's count of input rows.
    text = F.expr("coalesce(CAST(msg_value AS string), '')")
    candidates = records.filter(
        reduce(or_, [text.contains(clue) for clue in (*types, "\\u00")])
    )
    return with_parsed_event(candidates, schema).filter(
        F.col("event.event_type").isin(*types)
    )


def read_events(
    records: DataFrame,
    *fields: str,
    types: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per event: its position, time, type and ``fields``, and the columns in ``keep``.

    Only the keys that the fields need are parsed. Unreadable records are skipped, resends stay,
    and inventories lose their null elements.
    """
    paths = {name: FIELD_PATHS[name] for name in ("event_type", *fields)}
    schema = schemas.select_fields(schemas.EVENT, [path[0] for path in paths.values()])
    columns = [_extract_field(path).alias(name) for name, path in paths.items()]
    return filter_events(records, schema, types).select(
        *_POSITION_COLUMNS, *columns, *keep
    )


def read_player_actions(records: DataFrame, *fields: str) -> DataFrame:
    """The purchases and guild joins that name their player."""
    events = read_events(records, "username", *fields, types=game.PLAY_ACTIONS)
    return events.filter("username IS NOT NULL")


def purchases(records: DataFrame, *fields: str) -> DataFrame:
    """The purchases that name both their player and their item."""
    events = read_events(records, "username", "item_type", *fields, types=[game.BUY])
    return events.filter("username IS NOT NULL AND item_type IS NOT NULL").drop(
        "event_type"
    )


def read_guild_joins(records: DataFrame) -> DataFrame:
    """The joins that name both their player and their guild."""
    events = read_events(records, "username", "guild_name", types=[game.JOIN])
    return events.filter("username IS NOT NULL AND guild_name IS NOT NULL").drop(
        "event_type"
    )


def when_event_type(event_type: str, column: str) -> Column:
    """``column`` on events of one type, and null on the others, where a header may have set it."""
    return F.expr(f"IF(event_type = '{event_type}', {column}, NULL)")


def last_non_null(value: Column) -> Column:
    """Aggregate: the last non-null ``value`` among a group's events."""
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*EVENT_ORDER)))


def read_typed_events(records: DataFrame) -> DataFrame:
    """Events of every type in one flat table, with all known fields except the password."""
    omitted = ("event_type", "user_info", "info_password")
    events = read_events(
        records, *[name for name in FIELD_PATHS if name not in omitted]
    )
    inventories = ("inventory", "info_inventory")
    return events.withColumns({name: join_with_commas(name) for name in inventories})


def redact_account_events(records: DataFrame) -> DataFrame:
    """Signups and logins with a SHA-256 in place of the password, and without their raw text."""
    fields = (
        "host",
        "user_agent",
        "info_password",
        "info_session_datetime",
        "info_inventory",
    )
    return (
        read_events(records, *fields, types=game.ACCOUNT_ACTIONS)
        .withColumn("info_password", F.sha2("info_password", 256))
        .withColumn("info_inventory", join_with_commas("info_inventory"))
        .withColumnRenamed("info_password", "password_sha256")
    )


def dump(records: DataFrame) -> DataFrame:
    """Every record as text, with the offset at which a later read of its partition would go on.

    The ends are fixed first. What a live topic gains after that is left for the later read.
    """
    ends = records.groupBy("msg_partition").agg(
        F.expr("max(msg_offset) + 1 AS end_offset")
    )
    # Staged, the ends are known to be few, and the records need no shuffle.
    bounded = salted_join(records, stage(ends), "msg_partition").filter(
        "msg_offset < end_offset"
    )
    return bounded.select(
        *_POSITION_COLUMNS,
        value_text().alias("value_text"),
        F.octet_length("msg_value").cast("bigint").alias("value_bytes"),
        "end_offset",
    )


def _extract_field(path: Sequence[str]) -> Column:
    value = F.col(".".join(("event", *path)))
    return remove_nulls(value) if path[-1] == "inventory" else value

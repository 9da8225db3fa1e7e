"""Explicit schemas for the raw tables and their JSON payloads. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql.types import ArrayType, StringType, StructField, StructType

API_REQUESTS = """
    request_id bigint, request_ts timestamp, client_ip string, url string,
    host string, user_agent string, accept string, cookie string,
    extra_headers array<struct<header_name: string, header_value: string>>,
    offered_session_id string
"""
TOPIC_RECORDS = """
    msg_offset bigint, msg_partition int, topic string, msg_key binary, msg_value binary,
    msg_ts timestamp, ts_type int
"""
REQUEST_ARRIVALS = "request_id bigint, arrival_ts timestamp"
USER_RECORDS = "username string, user_info string"
SESSION_RECORDS = "session_id string, username string"
STORE_ENTRIES = "entry_key string, entry_value string"
ACCESS_LOG = "line_id bigint, server_name string, line_text string"
ITEM_CATALOG = "item_type string"

# Sort keys for the order in which requests and events are applied. Each uniquely identifies a row.
REQUEST_ORDER = ("request_ts", "request_id")
EVENT_ORDER = ("msg_ts", "msg_partition", "msg_offset")
# Sort key for the order in which requests arrive at a streaming validator.
ARRIVAL_ORDER = ("arrival_ts", "request_id")

# Maps column name to HTTP header name for headers that have a dedicated column.
HEADER_NAMES = {
    "host": "Host",
    "user_agent": "User-Agent",
    "accept": "Accept",
    "cookie": "Cookie",
}


def text_fields(names: Iterable[str]) -> list[StructField]:
    """Return a nullable string field for each name."""
    return [StructField(name, StringType()) for name in names]


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Project ``schema`` onto the named fields, deduplicated and in the order given."""
    return StructType([schema[name] for name in dict.fromkeys(names)])


_INVENTORY = StructField("inventory", ArrayType(StringType()))

USER_INFO = StructType(
    [*text_fields(["password", "session_datetime", "guild"]), _INVENTORY]
)

EVENT = StructType(
    [
        *text_fields(
            ["event_type", "username", "item_type", "item_quality", "guild_name"]
        ),
        *text_fields(["return_code", *HEADER_NAMES.values()]),
        _INVENTORY,
        StructField("user_info", USER_INFO),
    ]
)

"""Build the JSON events that the game server publishes to the topic for accepted requests.

The server merges a request's headers over the event's own fields, so a client can overwrite any
field by sending a header with that name. If a header is repeated, the last value is used.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NullType, StructField, StructType

from gameflow import game, schemas
from gameflow.functions.clock import truncate_to_second, utc_text
from gameflow.functions.text import join_with_commas
from gameflow.operators.events import filter_events
from gameflow.operators.joins import choose_salts, salted_join
from gameflow.operators.ordered import latest, aggregate_preceding_rows, total
from gameflow.operators.replay import Replay, with_min_sort_keys
from gameflow.operators.routing import (
    IS_ACCOUNT_ACTION,
    IS_BUY,
    IS_JOIN,
    IS_PLAY,
    IS_SIGNUP,
    deduplicate_requests,
)
from gameflow.operators.store import Store
from gameflow.schemas import REQUEST_ORDER
from gameflow.sources.scratch import stage

PUBLISHED_ACTIONS = (*game.PLAY_ACTIONS, *game.ACCOUNT_ACTIONS, game.DEFAULT)
HEADER_COLUMNS = (*schemas.HEADER_NAMES, "extra_headers")
# Request columns needed to build an event, in addition to the outcome.
SENT_COLUMNS = ("password", *HEADER_COLUMNS)

# SQL expressions for the event fields. Null fields are omitted from the event.
_HEADER_FIELDS = {name: column for column, name in schemas.HEADER_NAMES.items()}
_REQUESTED_FIELDS = {
    "event_type": "action",
    "item_type": f"IF({IS_BUY}, path_arg, NULL)",
    "item_quality": f"IF({IS_BUY}, '{game.ITEM_QUALITY}', NULL)",
    "guild_name": f"IF({IS_JOIN}, path_arg, NULL)",
}
_TEXT_FIELDS = _REQUESTED_FIELDS | {
    "username": f"IF({IS_PLAY}, username, NULL)",
    "return_code": f"IF({IS_SIGNUP}, '{game.SIGNUP_ACCEPTED}', NULL)",
}
_INVENTORY_JSON = (
    """'"inventory":[' || coalesce(substring_index(inventory, ',', held), '') || ']'"""
)
_USER_INFO_JSON = f"concat_ws(',', login_json, {_INVENTORY_JSON}, guild_json)"
# Each of these SQL expressions produces a complete JSON member, including its key.
_NESTED_JSON_MEMBERS = {
    "inventory": f"IF({IS_BUY}, {_INVENTORY_JSON}, NULL)",
    "user_info": f"""IF({IS_ACCOUNT_ACTION}, '"user_info":{{' || {_USER_INFO_JSON} || '}}', NULL)""",
}
_INCLUDES_ACCOUNT_STATE = f"({IS_BUY} OR {IS_ACCOUNT_ACTION})"
_IS_PUBLISHED = f"outcome = 'ok' AND action IN {PUBLISHED_ACTIONS}"
_IS_PUBLISH_CANDIDATE = (
    f"action IN {PUBLISHED_ACTIONS} AND NOT ({IS_PLAY} AND session_id IS NULL)"
)


def header_overrides(routed: DataFrame) -> DataFrame:
    """Return the fields each request would publish and the number overwritten by its headers."""
    requests = deduplicate_requests(
        routed, PUBLISHED_ACTIONS, "path_arg", *HEADER_COLUMNS
    )
    base_fields = _nullify_overwritten_fields(_REQUESTED_FIELDS | _HEADER_FIELDS)
    lines = [
        f"struct('{name}' AS name, '{name}=' || {base_fields[name]} AS line)"
        for name in sorted(base_fields)
    ]
    extra_line = (
        "struct(h.header_name AS name, h.header_name || '=' || h.header_value AS line)"
    )
    fields = f"concat(array({', '.join(lines)}), transform(extra_headers, h -> {extra_line}))"
    retained_flags = [f"bigint({value} IS NOT NULL)" for value in base_fields.values()]
    overridden_flags = [
        f"bigint({value} IS NOT NULL AND {base_fields[name]} IS NULL)"
        for name, value in _REQUESTED_FIELDS.items()
    ]
    return _deduplicate_headers(requests).selectExpr(
        "request_id",
        rf"array_join(sort_array({fields}).line, '\n') AS merged_fields",
        f"size(extra_headers) + {' + '.join(retained_flags)} AS field_count",
        f"{' + '.join(overridden_flags)} AS overridden",
    )


def build_event_records(
    routed: DataFrame,
    replay_result: Replay,
    num_partitions: int = 4,
    is_stored: bool = False,
) -> DataFrame:
    """Build one topic record per accepted request, excluding status page requests.

    Records are keyed by request id so that consumers can deduplicate them. Records with the same
    timestamp share a partition and use the request id as their offset, which preserves their order.
    To avoid rescanning the log, have the replay keep ``SENT_COLUMNS`` and pass its ``requests``.
    The outcomes are staged first, unless ``is_stored`` indicates they are read directly from a table.
    """
    accepted = replay_result.outcomes.filter(_IS_PUBLISHED)
    if not is_stored:
        accepted = stage(accepted)
    # Inventories are append-only, so each earlier state is a prefix of the final one. Only the prefix
    # length is shuffled with each row, and the wide header columns bypass the replay entirely.
    inventories = stage(
        _encode_inventories(replay_result.with_outcomes(accepted).end())
    )
    candidates = routed.filter(_IS_PUBLISH_CANDIDATE)
    with_state = _with_account_state(accepted, replay_result.start.users).filter(
        _INCLUDES_ACCOUNT_STATE
    )
    with_state = with_state.join(
        _encode_headers(candidates.filter(_INCLUDES_ACCOUNT_STATE)), "request_id"
    )
    salts = choose_salts(
        accepted.filter(_INCLUDES_ACCOUNT_STATE), inventories, "username"
    )
    with_state = salted_join(with_state, inventories, "username", salts=salts)
    without_state = accepted.filter(f"NOT {_INCLUDES_ACCOUNT_STATE}")
    without_state = without_state.join(
        _encode_headers(candidates.filter(f"NOT {_INCLUDES_ACCOUNT_STATE}")),
        "request_id",
    )
    return _with_json(
        with_state.unionByName(without_state, allowMissingColumns=True)
    ).selectExpr(
        "request_id AS msg_offset",
        f"int(pmod(xxhash64(request_ts), {num_partitions})) AS msg_partition",
        f"'{game.TOPIC_NAME}' AS topic",
        "binary(string(request_id)) AS msg_key",
        "json AS msg_value",
        "request_ts AS msg_ts",
        "0 AS ts_type",
    )


def find_spoofed_fields(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the true and published values of each event text field that a header changed."""
    candidates = requests.filter(
        f"arrays_overlap(extra_headers.header_name, array{(*_TEXT_FIELDS,)})"
    )
    headers = _deduplicate_headers(
        candidates.select("request_id", "extra_headers").distinct()
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {value}" for name, value in _TEXT_FIELDS.items()
    )
    return (
        outcomes.filter(_IS_PUBLISHED)
        .join(
            stage(headers.select("request_id", F.inline("extra_headers"))), "request_id"
        )
        .filter(F.col("header_name").isin(*_TEXT_FIELDS))
        .selectExpr(
            "request_id",
            "request_ts",
            "username",
            "header_name AS field_name",
            f"CASE header_name {when_clauses} END AS true_value",
            "header_value AS published_value",
        )
        .filter("true_value IS DISTINCT FROM published_value")
    )


def describe_published(records: DataFrame) -> DataFrame:
    """Parse topic records produced by ``build_event_records`` into one summary row per event."""
    # Parsing the items as nulls lets us count them without allocating a string for each.
    inventory_field = StructField("inventory", ArrayType(NullType()))
    user_info_schema = StructType(
        [*schemas.text_fields(["session_datetime", "guild"]), inventory_field]
    )
    fields = [
        *schemas.text_fields(_TEXT_FIELDS),
        inventory_field,
        StructField("user_info", user_info_schema),
    ]
    keyed_records = records.selectExpr(
        "*",
        "bigint(string(msg_key)) AS request_id",
        "bigint(size(json_object_keys(string(msg_value)))) AS field_count",
    )
    text_columns = [
        "event_type",
        "username",
        "item_type",
        "item_quality",
        "guild_name",
        "return_code",
    ]
    return filter_events(keyed_records, StructType(fields)).selectExpr(
        "request_id",
        "msg_ts",
        *[f"event.{name}" for name in text_columns],
        "event.user_info.session_datetime AS info_session_datetime",
        "event.user_info.guild AS info_guild",
        "bigint(array_size(nvl(event.inventory, event.user_info.inventory))) AS inventory_size",
        "field_count",
    )


def _with_account_state(accepted: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Add the account's ``guild`` before each request and its item count (``held``) after it."""
    changes = accepted.filter("username IS NOT NULL").selectExpr(
        "*", f"bigint({IS_BUY}) AS gained", f"IF({IS_JOIN}, path_arg, NULL) AS joined"
    )
    initial_state = with_min_sort_keys(
        stored_users.selectExpr(
            "username", "inventory_size AS gained", "guild AS joined"
        )
    )
    timeline = changes.unionByName(initial_state, allowMissingColumns=True)
    aggregates = {"guild": latest("joined"), "held_before": total("gained")}
    return (
        aggregate_preceding_rows(
            timeline, "username", REQUEST_ORDER, aggregates, is_stored=True
        )
        .filter("action IS NOT NULL")
        .selectExpr(*accepted.columns, "guild", "int(held_before + gained) AS held")
    )


def _deduplicate_headers(requests: DataFrame) -> DataFrame:
    """Drop null entries from ``extra_headers`` and keep the last value for each header name."""
    is_non_null = "h -> h.header_name IS NOT NULL AND h.header_value IS NOT NULL"
    reversed_headers = (
        f"reverse(filter(coalesce(extra_headers, array()), {is_non_null}))"
    )
    unique_headers = """filter(extra_headers, (h, place) ->
                        array_position(extra_headers.header_name, h.header_name) = place + 1)"""
    return (
        requests.withColumn("extra_headers", F.expr(reversed_headers))
        .withColumn("extra_headers", F.expr(unique_headers))
        .withColumn("extra_names", F.col("extra_headers.header_name"))
    )


def _nullify_overwritten_fields(fields: Mapping[str, str]) -> dict[str, str]:
    return {
        name: f"IF(array_contains(extra_names, '{name}'), NULL, {value})"
        for name, value in fields.items()
    }


def _json_object_sql(fields: Mapping[str, str]) -> str:
    """Return SQL that serializes the non-null ``fields`` as a JSON object."""
    pairs = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"to_json(named_struct({pairs}), map('ignoreNullFields', 'true'))"


def _with_json_fragments(df: DataFrame, **json_exprs: str) -> DataFrame:
    """Add a column per JSON object or array, with its outer brackets stripped, or null if empty."""
    strip_template = (
        "IF(length({0}) > 2, string(substr({0}, 2, length({0}) - 2)), NULL)"
    )
    serialized = df.withColumns(
        {name: F.expr(f"binary({sql})") for name, sql in json_exprs.items()}
    )
    return serialized.withColumns(
        {name: F.expr(strip_template.format(name)) for name in json_exprs}
    )


def _encode_inventories(store: Store) -> DataFrame:
    """Encode each player's ``inventory`` as comma-separated JSON strings, escaping commas in items.

    This way each item is encoded only once, no matter how many events include it.
    """
    item_json = r"replace(to_json(array(item_type)), ',', r'\u002c')"
    items = _with_json_fragments(store.items, item_type=item_json)
    inventories = replace(store, items=items).inventories()
    return inventories.withColumn("inventory", join_with_commas("inventory"))


def _encode_headers(requests: DataFrame) -> DataFrame:
    """Return one row per request with ``headers_json``, and ``extra_names`` if any overwrite a field."""
    extra_json = (
        "IF(size(extra_headers) > 0, to_json(map_from_entries(extra_headers)), NULL)"
    )
    standard_json = _json_object_sql(_nullify_overwritten_fields(_HEADER_FIELDS))
    has_overrides = (
        f"arrays_overlap(extra_names, array{(*_TEXT_FIELDS, *_NESTED_JSON_MEMBERS)})"
    )
    encoded = _with_json_fragments(
        _deduplicate_headers(requests), extra=extra_json, usual=standard_json
    ).selectExpr(
        "request_id",
        "password",
        "nullif(concat_ws(',', usual, extra), '') AS headers_json",
        f"IF({has_overrides}, extra_names, NULL) AS extra_names",
    )
    return encoded.dropDuplicates(["request_id"])


def _with_json(events: DataFrame) -> DataFrame:
    """Add ``json``, the UTF-8 payload built from the event's fields and pre-encoded fragments."""
    login_sql = _json_object_sql(
        {name: name for name in ("password", "session_datetime")}
    )
    encoded = _with_json_fragments(
        events.withColumn(
            "session_datetime", utc_text(truncate_to_second("request_ts"))
        ),
        text_json=_json_object_sql(_nullify_overwritten_fields(_TEXT_FIELDS)),
        login_json=f"IF({IS_ACCOUNT_ACTION}, {login_sql}, NULL)",
        guild_json=f"IF({IS_ACCOUNT_ACTION}, {_json_object_sql({'guild': 'guild'})}, NULL)",
    )
    nested_members = ", ".join(
        _nullify_overwritten_fields(_NESTED_JSON_MEMBERS).values()
    )
    members = f"concat_ws(',', text_json, {nested_members}, headers_json)"
    return encoded.withColumn("json", F.expr(f"binary('{{' || {members} || '}}')"))

"""DuckDB SQL for the topic jobs, plus the event-parsing CTEs shared with other queries."""


def json_field(json_expr: str, key: str) -> str:
    """Return SQL for the last value of ``key`` in a JSON object. DuckDB defaults to the first."""
    reverse_position = f"list_position(list_reverse(json_keys({json_expr})), '{key}')"
    return f"json_extract({json_expr}, '$.*')[-{reverse_position}]"


def json_text(json_expr: str, key: str) -> str:
    """Return SQL that extracts a JSON field as text."""
    return f"({json_field(json_expr, key)} ->> '$')"


def json_items(json_expr: str, key: str) -> str:
    """Return SQL for the non-null elements of a JSON field, or NULL if it is not an array."""
    field = json_field(json_expr, key)
    items = f"list_filter(json_extract_string({field}, '$[*]'), lambda item: item IS NOT NULL)"
    return f"CASE WHEN json_type({field}) = 'ARRAY' THEN {items} END"


def joined(list_expr: str) -> str:
    """Return SQL that formats a list as a comma-separated string."""
    return f"CASE WHEN len({list_expr}) = 0 THEN '' ELSE array_to_string({list_expr}, ',') END"


SESSION_ID = "nullif(regexp_extract(';' || cookie, '; *session_id=([^;]*)', 1), '')"
ORDER_BY_EVENT = "ORDER BY msg_ts, msg_partition, msg_offset"

EVENTS = f"""
decoded AS (SELECT *, try(decode(msg_value)) AS value_text FROM topic_records),
documents_read AS MATERIALIZED (
    SELECT *, CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS body
    FROM decoded
),
nested AS MATERIALIZED (
    SELECT *, CASE WHEN json_type({json_field("body", "user_info")}) = 'OBJECT'
                   THEN {json_field("body", "user_info")} END AS info
    FROM documents_read
),
all_records AS MATERIALIZED (
    SELECT *,
           {json_text("body", "event_type")} AS event_type,
           {json_text("body", "username")} AS username,
           {json_text("body", "item_type")} AS item_type,
           {json_text("body", "item_quality")} AS item_quality,
           {json_text("body", "guild_name")} AS guild_name,
           {json_text("body", "return_code")} AS return_code,
           {json_items("body", "inventory")} AS inventory,
           {json_text("body", "Host")} AS host,
           {json_text("body", "User-Agent")} AS user_agent,
           {json_text("body", "Accept")} AS accept,
           {json_text("body", "Cookie")} AS cookie,
           {json_text("info", "password")} AS info_password,
           {json_text("info", "session_datetime")} AS info_session_datetime,
           {json_text("info", "guild")} AS info_guild,
           {json_items("info", "inventory")} AS info_inventory
    FROM nested
),
game_events AS (SELECT * FROM all_records WHERE body IS NOT NULL),
actions AS (
    SELECT * FROM game_events
    WHERE event_type IN ('buy_item', 'join_guild') AND username IS NOT NULL
),
buys AS (SELECT * FROM actions WHERE event_type = 'buy_item' AND item_type IS NOT NULL),
joins AS (SELECT * FROM actions WHERE event_type = 'join_guild' AND guild_name IS NOT NULL)
"""

DUMP_TOPIC = """
SELECT msg_partition, msg_offset, msg_ts, try(decode(msg_value)) AS value_text,
       octet_length(msg_value) AS value_bytes,
       max(msg_offset) OVER (PARTITION BY msg_partition) + 1 AS end_offset
FROM topic_records
"""

PARSE_TOPIC_EVENTS = f"""
WITH {EVENTS}
SELECT msg_partition, msg_offset, msg_ts, event_type, username, item_type, item_quality,
       guild_name, return_code, {joined("inventory")} AS inventory, host, user_agent, accept,
       cookie, info_session_datetime, info_guild, {joined("info_inventory")} AS info_inventory
FROM game_events
"""

UNROUTED_EVENTS = f"""
WITH {EVENTS}
SELECT msg_partition, msg_offset, msg_ts,
       CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'unparsable'
            WHEN event_type IS NULL THEN 'missing_type'
            WHEN event_type = 'default' THEN 'default'
            ELSE 'unknown_type' END AS reason,
       event_type, coalesce(octet_length(msg_value), 0) AS value_bytes
FROM all_records
WHERE coalesce(event_type, '') NOT IN ('buy_item', 'join_guild', 'signup', 'login')
"""

REDACT_USER_EVENTS = f"""
WITH {EVENTS}
SELECT msg_partition, msg_offset, msg_ts, event_type, host, user_agent,
       sha256(info_password) AS password_sha256, info_session_datetime,
       {joined("info_inventory")} AS info_inventory
FROM game_events WHERE event_type IN ('signup', 'login')
"""

VALIDATE_EVENT_FIELDS = f"""
WITH {EVENTS},
typed AS (
    SELECT *, event_type = 'buy_item' AS is_buy, event_type = 'join_guild' AS is_join
    FROM game_events
),
checked AS (
    SELECT msg_partition, msg_offset, event_type, unnest([
        CASE WHEN (is_buy OR is_join) AND username IS NULL THEN 'missing_username' END,
        CASE WHEN (is_buy OR is_join) AND {SESSION_ID} IS NULL THEN 'missing_session' END,
        CASE WHEN is_buy AND (item_type IN (FROM item_catalog)) IS NOT TRUE THEN 'unknown_item' END,
        CASE WHEN is_buy AND coalesce(item_quality, '') <> 'common' THEN 'bad_quality' END,
        CASE WHEN is_buy AND (coalesce(len(inventory), 0) = 0 OR inventory[-1] <> item_type)
             THEN 'bad_inventory' END,
        CASE WHEN is_join AND coalesce(guild_name, '') = '' THEN 'missing_guild' END,
        CASE WHEN event_type IN ('signup', 'login') AND info IS NULL THEN 'missing_user_info' END,
        CASE WHEN event_type = 'signup' AND coalesce(return_code, '') <> '0'
             THEN 'bad_return_code' END
    ]) AS rule
    FROM typed
)
SELECT * FROM checked WHERE rule IS NOT NULL
"""

EVENT_FIELD_PROFILE = f"""
WITH {EVENTS},
carried AS (
    SELECT event_type, 'event' AS scope, unnest(list_distinct(json_keys(body))) AS field_name
    FROM game_events
    UNION ALL
    SELECT event_type, 'user_info', unnest(list_distinct(json_keys(info))) FROM game_events
)
SELECT event_type, scope, field_name, count(*) AS events,
       (CASE WHEN scope = 'user_info'
             THEN field_name IN ('password', 'session_datetime', 'inventory')
                  AND event_type IN ('buy_item', 'signup', 'login')
             WHEN field_name IN ('Accept', 'Host', 'User-Agent', 'Cookie', 'event_type')
             THEN event_type IN ('buy_item', 'join_guild', 'signup', 'login')
             WHEN field_name = 'username' THEN event_type IN ('buy_item', 'join_guild')
             WHEN field_name IN ('item_type', 'item_quality') THEN event_type = 'buy_item'
             WHEN field_name = 'guild_name' THEN event_type = 'join_guild'
             WHEN field_name = 'user_info' THEN event_type IN ('buy_item', 'signup', 'login')
        END) IS TRUE AS is_stored
FROM carried GROUP BY event_type, scope, field_name
"""

TOPIC_OFFSET_AUDIT = """
WITH stepped AS (
    SELECT msg_partition, msg_offset, msg_offset - lag(msg_offset) OVER earlier AS step,
           greatest(epoch_us(max(msg_ts) OVER earlier) - epoch_us(msg_ts), 0) AS lateness
    FROM topic_records
    WINDOW earlier AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition, count(*) AS records, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (step > 1) AS gaps, count(*) FILTER (lateness > 10000000) AS late_records,
       max(lateness) AS max_late_micros
FROM stepped GROUP BY ALL
"""

INVENTORY_CHAIN_BREAKS = f"""
WITH {EVENTS},
chained AS (
    SELECT *, lag(inventory) OVER (PARTITION BY username {ORDER_BY_EVENT}) AS previous,
           list_append(coalesce(previous, []), item_type) AS expected
    FROM buys WHERE inventory IS NOT NULL
)
SELECT msg_partition, msg_offset, username,
       CASE WHEN inventory = previous THEN 'repeat'
            WHEN len(inventory) > len(expected) THEN 'gap'
            ELSE 'rewritten' END AS kind,
       len(expected) AS expected_size, len(inventory) AS reported_size
FROM chained WHERE inventory <> expected
"""

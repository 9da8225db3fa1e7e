"""DuckDB reference queries for the expected contents of the event tables."""

from gameflow.plans.topic_sql import EVENTS, SESSION_ID, joined

STORED = f"""
{EVENTS},
stored_rows AS (
    SELECT * REPLACE ({joined("info_inventory")} AS info_inventory),
           value_text AS raw_event, msg_ts::TIMESTAMP::VARCHAR AS "timestamp",
           CASE WHEN event_type = 'buy_item' THEN 'events_buy'
                WHEN event_type = 'join_guild' THEN 'events_guild'
                WHEN event_type IN ('signup', 'login') THEN 'events_user'
                ELSE 'events_unrouted' END AS table_name
    FROM all_records
)
"""

STREAM_BUY_EVENTS = f"""
WITH {STORED}
SELECT raw_event, "timestamp", accept, host, user_agent, event_type, username, item_type, cookie,
       item_quality, info_password, info_session_datetime, info_inventory
FROM stored_rows WHERE table_name = 'events_buy'
"""

STREAM_GUILD_EVENTS = f"""
WITH {STORED}
SELECT raw_event, "timestamp", accept, host, user_agent, event_type, username, cookie, guild_name
FROM stored_rows WHERE table_name = 'events_guild'
"""

STREAM_USER_EVENTS = f"""
WITH {STORED}
SELECT raw_event, "timestamp", accept, host, user_agent, event_type, info_password,
       info_session_datetime, info_inventory, cookie
FROM stored_rows WHERE table_name = 'events_user'
"""

STREAM_ALL_EVENT_TABLES = f"""
WITH {STORED}
SELECT table_name, msg_ts::DATE AS event_date, count(*) AS row_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS raw_bytes
FROM stored_rows GROUP BY ALL
"""

SWORD_PURCHASE_COUNT = f"""
WITH {EVENTS}
SELECT count(*) AS sword_count FROM game_events
WHERE event_type = 'buy_item' AND item_type = 'sword'
"""

REGISTER_EVENT_TABLES = f"""
WITH {STORED},
declared AS (
    SELECT table_name, unnest(
        ['raw_event', 'timestamp', 'accept', 'host', 'user_agent', 'event_type', 'cookie'] || own
    ) AS column_name
    FROM (VALUES ('events_buy', ['username', 'item_type', 'item_quality', 'user_info']),
                 ('events_guild', ['username', 'guild_name']),
                 ('events_user', ['user_info'])) AS layouts (table_name, own)
),
filled AS (
    UNPIVOT (
        SELECT table_name, raw_event, "timestamp", accept, host, user_agent, event_type, cookie,
               username, item_type, item_quality, guild_name, info::VARCHAR AS user_info
        FROM stored_rows
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE content
)
SELECT table_name, column_name,
       CASE WHEN column_name = 'user_info'
            THEN 'struct<password:string,session_datetime:string,inventory:array<string>>'
            ELSE 'string' END AS data_type,
       count(content) AS filled_rows
FROM declared LEFT JOIN filled USING (table_name, column_name) GROUP BY ALL
"""

QUERY_LIVE_TABLES = f"""
WITH {STORED},
asked AS (
    SELECT *, unnest(['events_buy', 'events_guild', 'events_user']) AS asked_of
    FROM (VALUES (1, TIMESTAMPTZ '2025-03-17'), (2, TIMESTAMPTZ '2025-03-31'),
                 (3, TIMESTAMPTZ 'infinity')) AS stages (stage, stage_end)
)
SELECT stage, asked_of AS table_name, count(msg_ts) AS row_count,
       count(*) FILTER (asked_of = 'events_buy' AND item_type = 'sword') AS sword_count,
       max(msg_ts) AS latest_ts
FROM asked LEFT JOIN stored_rows ON asked_of = stored_rows.table_name AND msg_ts < stage_end
GROUP BY stage, asked_of
"""

MIGRATE_EVENT_TABLES = f"""
WITH {STORED}
SELECT table_name, "timestamp", event_type, cookie, sha256(raw_event) AS raw_sha256,
       if(table_name = 'events_buy', {joined("inventory")}, NULL) AS inventory,
       if(table_name = 'events_user', return_code, NULL) AS return_code,
       if(table_name = 'events_user', info_guild, NULL) AS info_guild
FROM stored_rows WHERE table_name IN ('events_buy', 'events_user')
"""

ERASE_DELETED_PLAYERS = f"""
WITH {STORED},
deleted AS (FROM session_records ANTI JOIN user_records USING (username)),
judged AS (
    SELECT *, if(table_name <> 'events_user' AND username IS NOT NULL,
                 username IN (SELECT username FROM deleted),
                 {SESSION_ID} IN (SELECT session_id FROM deleted)) IS TRUE AS is_erased
    FROM stored_rows WHERE table_name <> 'events_unrouted'
)
SELECT table_name, msg_ts::DATE AS event_date, count(*) AS rows_before,
       count(*) FILTER (is_erased) AS rows_erased, count(*) FILTER (NOT is_erased) AS rows_after,
       sum(if(is_erased, 0, octet_length(msg_value)))::BIGINT AS raw_bytes
FROM judged GROUP BY ALL
"""

# The deterministic columns of the restart, progress and compaction reports.
TABLE_TOTALS_BY_DAY = f"""
WITH {STORED}
SELECT table_name, msg_ts::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT (raw_event, msg_ts)) AS distinct_rows,
       sum(octet_length(msg_value))::BIGINT AS raw_bytes
FROM stored_rows WHERE table_name <> 'events_unrouted' GROUP BY ALL
"""

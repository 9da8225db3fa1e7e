"""DuckDB reference queries for the game store dump jobs."""

from gameflow.plans.defaults import DUMP_TIME
from gameflow.plans.requests_sql import REQUESTS
from gameflow.plans.topic_sql import (
    EVENTS,
    ORDER_BY_EVENT,
    SESSION_ID,
    joined,
    json_items,
    json_text,
)

DUMPED_AT = f"TIMESTAMPTZ '{DUMP_TIME.isoformat()}'"

USERS = rf"""
user_documents AS MATERIALIZED (
    SELECT username, CASE WHEN try(json_type(user_info)) = 'OBJECT' THEN user_info END AS record
    FROM user_records
),
user_fields AS (
    SELECT username, record IS NOT NULL AS is_valid,
           {json_text("record", "password")} AS password,
           {json_text("record", "session_datetime")} AS clock,
           {json_text("record", "guild")} AS guild,
           coalesce({json_items("record", "inventory")}, []) AS inventory
    FROM user_documents
),
stored_users AS (
    SELECT *, CASE WHEN regexp_full_match(clock, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                    AND clock >= '0001'
                   THEN try_strptime(clock, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ END AS last_active
    FROM user_fields
)
"""


def _reported_state_cte(condition: str) -> str:
    return f"""
reported AS (
    SELECT username, date_trunc('second', max(msg_ts)) AS last_active,
           last(inventory {ORDER_BY_EVENT})
               FILTER (event_type = 'buy_item' AND inventory IS NOT NULL) AS inventory,
           last(guild_name {ORDER_BY_EVENT})
               FILTER (event_type = 'join_guild' AND guild_name IS NOT NULL) AS guild
    FROM actions WHERE {condition} GROUP BY username
)
"""


LOAD_USER_RECORDS = f"""
WITH {USERS}
SELECT username, is_valid, last_active, guild, {joined("inventory")} AS inventory,
       len(stored_users.inventory) AS inventory_size
FROM stored_users
"""

STATUS_REPORT = f"""
WITH {USERS},
shown AS (
    SELECT username, last_active, {joined("inventory")} AS inventory, guild,
           date_diff('second', last_active, {DUMPED_AT}) AS elapsed
    FROM stored_users
)
SELECT 'session' AS section, session_id AS entry_key, username, last_active, inventory, guild,
       if(elapsed <= 7200, 'active', 'inactive') AS status,
       if((elapsed % 86400 + 86400) % 86400 <= 7200, 'active', 'inactive') AS status_day_wrap
FROM session_records LEFT JOIN shown USING (username)
UNION ALL
SELECT 'user', username, username, last_active, inventory, guild, NULL, NULL FROM shown
"""

VALIDATE_SESSIONS = f"""
WITH {REQUESTS}, {USERS}
SELECT request_id, action, s.username, sec - epoch(last_active)::BIGINT AS idle_seconds,
       CASE WHEN r.session_id IS NULL THEN 'no_cookie'
            WHEN s.username IS NULL THEN 'invalid_session'
            WHEN u.username IS NULL THEN 'invalid_username'
            WHEN last_active IS NULL THEN 'never_active'
            WHEN idle_seconds > 7200 THEN 'expired'
            WHEN action = 'buy_item' AND path_arg NOT IN (FROM item_catalog) THEN 'not_in_stock'
            ELSE 'ok' END AS outcome
FROM routed r
LEFT JOIN session_records s ON r.session_id = s.session_id
LEFT JOIN stored_users u ON s.username = u.username
WHERE is_play
"""

STORE_INTEGRITY_AUDIT = f"""
WITH {USERS}
SELECT 'orphan_session' AS problem, session_id AS entry_key
FROM session_records ANTI JOIN user_records USING (username)
UNION ALL SELECT 'no_session', username FROM user_records ANTI JOIN session_records USING (username)
UNION ALL SELECT 'many_sessions', username FROM user_records JOIN session_records USING (username)
          GROUP BY username HAVING count(*) > 1
UNION ALL SELECT 'unreadable_record', username FROM stored_users WHERE NOT is_valid
UNION ALL SELECT 'never_active', username FROM stored_users WHERE is_valid AND last_active IS NULL
UNION ALL SELECT 'future_activity', username FROM stored_users WHERE last_active > {DUMPED_AT}
UNION ALL SELECT 'digit_username', username FROM user_records
          WHERE regexp_full_match(username, '[0-9]+')
"""

RECONCILE_STORE_WITH_TOPIC = f"""
WITH {USERS}, {EVENTS}, {_reported_state_cte(f"msg_ts < {DUMPED_AT}")}
SELECT coalesce(s.username, r.username) AS username,
       CASE WHEN s.username IS NULL THEN 'only_in_topic'
            WHEN r.username IS NULL THEN 'only_in_store'
            WHEN NOT is_valid THEN 'unreadable_record'
            WHEN s.inventory <> coalesce(r.inventory, []) THEN 'inventory_differs'
            WHEN s.guild IS DISTINCT FROM r.guild THEN 'guild_differs'
            ELSE 'match' END AS verdict,
       len(s.inventory) AS store_items,
       if(r.username IS NULL, NULL, coalesce(len(r.inventory), 0)) AS topic_items,
       s.guild AS store_guild, r.guild AS topic_guild
FROM stored_users s FULL JOIN reported r ON s.username = r.username
"""

UPSERT_USER_RECORDS = f"""
WITH {USERS}, {EVENTS}, {_reported_state_cte(f"msg_ts >= {DUMPED_AT}")}
SELECT coalesce(s.username, r.username) AS username,
       greatest(s.last_active, r.last_active) AS last_active, coalesce(r.guild, s.guild) AS guild,
       {joined("coalesce(r.inventory, s.inventory, [])")} AS inventory,
       len(coalesce(r.inventory, s.inventory, [])) AS inventory_size,
       CASE WHEN r.username IS NULL THEN 'store' WHEN s.username IS NULL THEN 'topic'
            ELSE 'both' END AS row_source
FROM stored_users s FULL JOIN reported r ON s.username = r.username
"""

SPLIT_STORE_DUMP = f"""
WITH entry_documents AS MATERIALIZED (
    SELECT *, CASE WHEN try(json_type(entry_value)) = 'OBJECT' THEN entry_value END AS body,
           if(regexp_full_match(entry_key, '[0-9]+'), 'session', 'user') AS server_kind
    FROM store_entries
),
entries AS (
    SELECT *, if({json_text("body", "password")} IS NULL, server_kind, 'user') AS kind,
           if(kind = 'user', entry_key, entry_value) AS username
    FROM entry_documents
),
user_records AS (SELECT username, entry_value AS user_info FROM entries WHERE kind = 'user'),
{USERS}
SELECT entry_key, server_kind, kind, username,
       CASE is_valid WHEN true THEN 'ok' WHEN false THEN 'unreadable' ELSE 'missing' END
           AS record_state,
       last_active, guild, if(is_valid, {joined("inventory")}, NULL) AS inventory
FROM entries LEFT JOIN stored_users USING (username)
"""

RESTORE_STORE_FROM_TOPIC = f"""
WITH {EVENTS},
steps AS (
    SELECT * REPLACE (if(event_type = 'login', NULL, username) AS username),
           {SESSION_ID} AS session_id
    FROM (FROM actions UNION ALL FROM game_events WHERE event_type = 'login')
),
owned AS (
    SELECT *, if(session_id IS NULL, username,
                 last_value(username IGNORE NULLS) OVER (PARTITION BY session_id {ORDER_BY_EVENT}))
              AS player
    FROM steps
),
restored AS (
    SELECT player, date_trunc('second', max(msg_ts)) AS last_active,
           last(guild_name {ORDER_BY_EVENT})
               FILTER (event_type = 'join_guild' AND guild_name IS NOT NULL) AS guild,
           last(inventory {ORDER_BY_EVENT})
               FILTER (event_type = 'buy_item' AND inventory IS NOT NULL) AS items,
           first(info_password {ORDER_BY_EVENT})
               FILTER (event_type = 'login' AND info_password IS NOT NULL) AS secret
    FROM owned WHERE player IS NOT NULL GROUP BY player
)
SELECT 'user' AS kind, player AS entry_key, player AS username, last_active, guild,
       coalesce({joined("items")}, '') AS inventory, sha256(secret) AS password_sha256
FROM restored
UNION ALL
SELECT 'session', session_id, last(username {ORDER_BY_EVENT}), NULL, NULL, NULL, NULL
FROM steps WHERE session_id IS NOT NULL AND username IS NOT NULL GROUP BY session_id
"""

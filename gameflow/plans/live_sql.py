"""DuckDB reference queries for the expected live table contents once all input has arrived."""

from gameflow.plans.guilds_sql import GUILD_MEMBERSHIP
from gameflow.plans.players_sql import PLAY_SESSIONS
from gameflow.plans.replays_sql import PUBLISH_EVENTS, REPLAY_REQUESTS, USER_STATE
from gameflow.plans.topic_sql import EVENTS, ORDER_BY_EVENT, SESSION_ID

STREAM_REQUEST_OUTCOMES = REPLAY_REQUESTS

STREAM_PUBLISH_EVENTS = PUBLISH_EVENTS

STREAM_USER_STATE = f"""
SELECT username, session_datetime, guild, inventory, inventory_size, rejected_actions
FROM ({USER_STATE}) JOIN (
    SELECT username, count(*) FILTER (outcome IN ('expired', 'not_in_stock')) AS rejected_actions
    FROM ({REPLAY_REQUESTS}) GROUP BY username
) USING (username)
"""

STREAM_ITEM_WINDOWS = f"""
WITH {EVENTS}
SELECT date_trunc('hour', msg_ts) AS window_start, item_type, count(*) AS purchases,
       max(msg_ts) AS last_purchase_ts
FROM game_events WHERE event_type = 'buy_item' GROUP BY ALL
"""

# When duplicates arrive together, keep the one with the lowest partition and offset.
STREAM_DROP_RESENDS = f"""
WITH {EVENTS}
SELECT msg_ts, sha256(msg_value) AS value_sha256, event_type, username, msg_partition, msg_offset
FROM game_events QUALIFY row_number() OVER (PARTITION BY msg_ts, msg_value {ORDER_BY_EVENT}) = 1
"""

STREAM_PLAY_SESSIONS = f"SELECT * EXCLUDE (session_no) FROM ({PLAY_SESSIONS})"

STREAM_GUILD_SIZES = f"""
SELECT guild_name, count(*) AS members, max(joined_ts) AS newest_join_ts
FROM ({GUILD_MEMBERSHIP}) GROUP BY guild_name
"""

STREAM_JOIN_THEN_BUY = f"""
WITH {EVENTS}
SELECT j.msg_partition, j.msg_offset, j.username, j.guild_name, j.msg_ts AS joined_ts,
       count(b.msg_ts) AS purchases, min(b.msg_ts) AS first_purchase_ts
FROM (SELECT * FROM actions WHERE event_type = 'join_guild') j
LEFT JOIN (SELECT * FROM actions WHERE event_type = 'buy_item') b
    ON j.username = b.username AND b.msg_ts BETWEEN j.msg_ts AND j.msg_ts + INTERVAL 600 SECONDS
GROUP BY ALL
"""

STREAM_ATTRIBUTE_LOGINS = f"""
WITH {EVENTS},
logins AS (
    SELECT msg_partition, msg_offset, msg_ts, {SESSION_ID} AS session_id
    FROM game_events WHERE event_type = 'login'
)
SELECT *, CASE WHEN session_id IS NULL THEN 'no_cookie' WHEN username IS NULL THEN 'unknown_session'
               ELSE 'matched' END AS attribution
FROM logins LEFT JOIN session_records USING (session_id)
"""

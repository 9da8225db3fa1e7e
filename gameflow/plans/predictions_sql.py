"""DuckDB reference queries for the ground truth used to evaluate the models."""

from gameflow.plans.dumps_sql import DUMPED_AT
from gameflow.plans.topic_sql import EVENTS, ORDER_BY_EVENT

CHURN_LABELS = f"""
WITH {EVENTS}
SELECT username,
       date_diff('second', max(msg_ts) FILTER (msg_ts < {DUMPED_AT}), {DUMPED_AT}) AS idle_seconds,
       NOT bool_or(msg_ts >= {DUMPED_AT} AND msg_ts < {DUMPED_AT} + INTERVAL 14 DAYS) AS churned
FROM actions GROUP BY username HAVING min(msg_ts) < {DUMPED_AT}
"""

LATER_PURCHASES = f"""
WITH {EVENTS}
SELECT msg_partition, msg_offset, username,
       lag(item_type) OVER (PARTITION BY username {ORDER_BY_EVENT}) AS previous_item,
       item_type AS actual_item
FROM buys SEMI JOIN item_catalog USING (item_type)
QUALIFY msg_ts >= {DUMPED_AT} AND previous_item IS NOT NULL
"""

ACTION_SHARES = f"""
WITH {EVENTS},
kinds AS (SELECT *, if(event_type = 'buy_item', item_type, NULL) AS bought FROM actions)
SELECT username, count(*) AS actions,
       count(*) FILTER (bought = 'sword') / count(*) AS sword_share,
       count(*) FILTER (bought = 'potion') / count(*) AS potion_share,
       count(*) FILTER (bought = 'shield') / count(*) AS shield_share,
       count(*) FILTER (event_type = 'join_guild') / count(*) AS join_share
FROM kinds GROUP BY username
"""

GUILDS_JOINED = f"""
WITH {EVENTS} SELECT DISTINCT username, guild_name, msg_ts >= {DUMPED_AT} AS is_later FROM joins
"""

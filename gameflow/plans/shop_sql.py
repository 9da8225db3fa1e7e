"""DuckDB SQL for the purchase reports."""

from gameflow.plans.players_sql import SESSIONS
from gameflow.plans.topic_sql import EVENTS, ORDER_BY_EVENT

ITEM_COUNTS = f"""
WITH {EVENTS}
SELECT item_type, count(*) AS purchases, count(DISTINCT username) AS buyers,
       count(*) / sum(count(*)) OVER () AS share
FROM game_events WHERE event_type = 'buy_item' GROUP BY item_type
"""

ITEM_HOLDINGS = f"""
WITH {EVENTS},
owned AS (
    SELECT username, unnest(last(inventory {ORDER_BY_EVENT})) AS item FROM actions
    WHERE event_type = 'buy_item' AND inventory IS NOT NULL GROUP BY username
),
counted AS (SELECT item, username, count(*) AS held FROM owned GROUP BY ALL)
SELECT item AS item_type, count(*) AS holders, sum(held)::BIGINT AS units, max(held) AS most_held,
       first(username ORDER BY held DESC, username) AS top_holder
FROM counted GROUP BY item
"""

PURCHASE_CUBE = f"""
WITH {EVENTS}
SELECT grouping(event_date, item_type, user_agent)::INTEGER AS rolled_up, event_date, item_type,
       user_agent, count(*) AS purchases, count(DISTINCT username) AS buyers
FROM (SELECT *, msg_ts::DATE AS event_date FROM game_events WHERE event_type = 'buy_item')
GROUP BY CUBE (event_date, item_type, user_agent) HAVING count(*) > 0
"""

TOP_BUYERS = f"""
WITH {EVENTS},
counted AS (
    SELECT date_trunc('week', msg_ts)::DATE AS week_start, item_type, username, count(*) purchases
    FROM buys GROUP BY ALL
)
SELECT week_start, item_type,
       (row_number() OVER (PARTITION BY week_start, item_type
                           ORDER BY purchases DESC, username))::INTEGER AS place,
       username, purchases
FROM counted QUALIFY place <= 10
"""

ITEM_TRANSITIONS = f"""
WITH {EVENTS},
steps AS (
    SELECT username, lag(item_type) OVER (PARTITION BY username {ORDER_BY_EVENT}) AS from_item,
           item_type AS to_item
    FROM buys
)
SELECT from_item, to_item, count(*) AS transitions, count(DISTINCT username) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY from_item) AS share
FROM steps WHERE from_item IS NOT NULL GROUP BY from_item, to_item
"""

BASKET_ITEM_PAIRS = f"""
WITH {SESSIONS},
contents AS (
    SELECT *, count(*) OVER (PARTITION BY item_type) AS holding
    FROM (SELECT DISTINCT username, session_no, item_type FROM in_sessions
          WHERE event_type = 'buy_item' AND item_type IS NOT NULL)
)
SELECT a.item_type AS item_a, b.item_type AS item_b, count(*) AS baskets,
       count(*) / a.holding AS confidence,
       count(*) / a.holding / b.holding
           * (SELECT count(DISTINCT (username, session_no)) FROM contents) AS lift
FROM contents a JOIN contents b USING (username, session_no)
WHERE a.item_type <> b.item_type GROUP BY a.item_type, b.item_type, a.holding, b.holding
"""

PURCHASES_BY_GUILD = f"""
WITH {EVENTS},
credited AS (
    SELECT username, event_type, item_type,
           last_value(if(event_type = 'join_guild', guild_name, NULL) IGNORE NULLS)
               OVER (PARTITION BY username {ORDER_BY_EVENT}) AS guild_name
    FROM actions
)
SELECT guild_name, item_type, count(*) AS purchases, count(DISTINCT username) AS buyers
FROM credited WHERE event_type = 'buy_item' AND item_type IS NOT NULL GROUP BY ALL
"""

"""DuckDB reference queries for the guild reports."""

from gameflow.plans.topic_sql import EVENTS, ORDER_BY_EVENT

_MOVES = f"""
{EVENTS},
moves AS (SELECT *, lag(guild_name) OVER (PARTITION BY username {ORDER_BY_EVENT}) AS was FROM joins)
"""

GUILD_MEMBERSHIP = f"""
WITH {EVENTS}
SELECT username, last(guild_name {ORDER_BY_EVENT}) AS guild_name, max(msg_ts) AS joined_ts,
       count(*) AS joins, count(DISTINCT guild_name) AS guilds_tried
FROM joins GROUP BY username
"""

GUILD_HISTORY = f"""
WITH {_MOVES},
numbered AS (
    SELECT *, count(*) FILTER (guild_name IS DISTINCT FROM was)
                  OVER (PARTITION BY username {ORDER_BY_EVENT}) AS period_no
    FROM moves
)
SELECT username, period_no, guild_name, min(msg_ts) AS valid_from,
       lead(min(msg_ts)) OVER (PARTITION BY username ORDER BY period_no) AS valid_to,
       count(*) AS joins
FROM numbered GROUP BY username, period_no, guild_name
"""

GUILD_SIZES_DAILY = f"""
WITH {EVENTS},
days AS (
    SELECT event_date, lag(event_date) OVER (ORDER BY event_date) AS day_before
    FROM (SELECT DISTINCT msg_ts::DATE AS event_date FROM joins)
),
rosters AS (
    SELECT event_date, username, last(guild_name {ORDER_BY_EVENT}) AS guild_now,
           last(guild_name {ORDER_BY_EVENT}) FILTER (msg_ts::DATE <= day_before) AS was
    FROM days JOIN joins ON msg_ts::DATE <= event_date GROUP BY ALL
)
SELECT event_date, guild_name, count(*) FILTER (guild_now = guild_name) AS members,
       count(*) FILTER (was IS DISTINCT FROM guild_name) AS gained,
       count(*) FILTER (guild_now <> guild_name) AS lost
FROM (SELECT *, unnest(list_distinct([guild_now, was])) AS guild_name FROM rosters) GROUP BY ALL
"""

GUILD_SWITCH_FLOWS = f"""
WITH {_MOVES},
flows AS (
    SELECT was AS from_guild, guild_name AS to_guild, count(*) AS switches,
           count(DISTINCT username) AS players
    FROM moves WHERE was <> guild_name GROUP BY ALL
)
SELECT f.*, f.switches - coalesce(back.switches, 0) AS net_switches
FROM flows f LEFT JOIN flows back ON f.from_guild = back.to_guild AND f.to_guild = back.from_guild
"""

# The nodes of the graph whose edges are the switch flows.
GUILD_NAMES = f"WITH {EVENTS} SELECT DISTINCT guild_name FROM joins"

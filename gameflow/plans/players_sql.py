"""DuckDB reference queries for the player activity reports."""

from gameflow.plans.topic_sql import EVENTS, ORDER_BY_EVENT

SESSIONS = f"""
{EVENTS},
timed AS (SELECT *, floor(epoch_us(msg_ts) / 1000000)::BIGINT AS sec FROM actions),
paused AS (SELECT *, sec - lag(sec) OVER (PARTITION BY username {ORDER_BY_EVENT}) AS pause FROM timed),
in_sessions AS (
    SELECT *, 1 + count(*) FILTER (pause > 7200) OVER (PARTITION BY username {ORDER_BY_EVENT}) session_no
    FROM paused
)
"""

EVENT_TYPE_COUNTS = f"""
WITH {EVENTS}
SELECT event_type, count(*) AS events, count(*) / sum(count(*)) OVER () AS share,
       min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM game_events GROUP BY event_type
"""

CLIENT_BREAKDOWN = f"""
WITH {EVENTS}
SELECT array_to_string(string_split(regexp_replace(
           translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           ':[0-9]+$', ''), '.')[-2:], '.') AS host_domain,
       user_agent,
       count(*) FILTER (event_type = 'buy_item') AS purchases,
       count(*) FILTER (event_type = 'join_guild') AS joins,
       count(*) FILTER (event_type = 'signup') AS signups,
       count(*) FILTER (event_type = 'login') AS logins,
       count(*) - purchases - joins - signups - logins AS other_events,
       count(DISTINCT username) AS players
FROM game_events GROUP BY host_domain, user_agent
"""

PLAY_SESSIONS = f"""
WITH {SESSIONS}
SELECT username, session_no, min(msg_ts) AS start_ts, max(msg_ts) AS end_ts,
       count(*) FILTER (event_type = 'buy_item') AS purchases,
       count(*) FILTER (event_type = 'join_guild') AS joins
FROM in_sessions GROUP BY ALL
"""

DAILY_ACTIVE_PLAYERS = f"""
WITH {EVENTS},
played AS (
    SELECT DISTINCT username, msg_ts::DATE AS day,
           min(msg_ts::DATE) OVER (PARTITION BY username) AS first_day
    FROM actions
),
days AS (SELECT DISTINCT day AS event_date FROM played)
SELECT event_date, count(DISTINCT username) FILTER (day = event_date) AS active_players,
       count(DISTINCT username) FILTER (first_day = event_date) AS new_players,
       count(DISTINCT username) AS weekly_players
FROM days JOIN played ON day BETWEEN event_date - 6 AND event_date GROUP BY ALL
"""

ACTIVE_PLAYERS_BY_HOUR = f"""
WITH {SESSIONS},
hours AS (
    SELECT DISTINCT unnest(generate_series(sec // 3600 * 3600, sec + 7200, 3600)) AS hour FROM timed
),
firsts AS (SELECT min(sec) AS first_sec FROM timed GROUP BY username),
active AS (
    SELECT hour, count(DISTINCT username) AS active_players
    FROM hours JOIN timed ON sec BETWEEN hour - 7200 AND hour GROUP BY hour
)
SELECT to_timestamp(hour) AS as_of, active_players,
       (SELECT count(*) FROM firsts WHERE first_sec <= hour) - active_players AS inactive_players
FROM active
"""

# Exact idle gaps used to validate the approximate percentiles.
IDLE_GAPS = f"""
WITH {SESSIONS}
SELECT event_type, list(pause ORDER BY pause) AS gaps FROM paused
WHERE pause IS NOT NULL GROUP BY event_type
"""

# Exact counts used to validate the approximate distinct player counts.
PLAYERS_BY_PERIOD = f"""
WITH {EVENTS},
periods AS (
    SELECT username, unnest(['day', 'week', 'all']) AS grain,
           unnest([msg_ts, date_trunc('week', msg_ts), (SELECT min(msg_ts) FROM actions)]) AS began
    FROM actions
)
SELECT grain, began::DATE AS period_start, count(*) AS actions, count(DISTINCT username) AS players
FROM periods GROUP BY ALL
"""

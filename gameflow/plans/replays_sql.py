"""DuckDB reference queries for the replay jobs, using window functions partitioned by account."""

from gameflow.plans.dumps_sql import DUMPED_AT, USERS
from gameflow.plans.requests_sql import HEADERS, REQUESTS

_PRECEDING_ROWS = "ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_COLUMNS = "request_id, request_ts, turn, sec, action, is_play, path_arg"
_OUTCOME_WITHOUT_EXPIRY = """
    CASE WHEN action = 'none' THEN 'not_found'
         WHEN NOT is_play THEN 'ok'
         WHEN session_id IS NULL THEN 'no_cookie'
         WHEN owner IS NULL THEN 'invalid_session'
         WHEN action = 'buy_item' AND path_arg NOT IN (FROM item_catalog) THEN 'not_in_stock'
         ELSE 'ok' END
"""

_ATTRIBUTED = f"""
{REQUESTS},
issues AS (SELECT offered_session_id AS session_id, turn, username AS owner FROM accounts),
attributed AS MATERIALIZED (
    SELECT {_COLUMNS}, username, outcome FROM attempts
    UNION ALL
    SELECT {_COLUMNS}, if(is_play, owner, NULL), {_OUTCOME_WITHOUT_EXPIRY}
    FROM routed ASOF LEFT JOIN issues USING (session_id, turn)
    WHERE action NOT IN ('signup', 'login')
)
"""


def _session_expiry_sql(timeout_seconds: int) -> str:
    """Build SQL that marks attributed requests expired from an idle timeout to the next login."""
    return f"""
    SELECT {_COLUMNS}, username,
           CASE WHEN is_play AND username IS NOT NULL
                 AND max(pause) OVER (PARTITION BY username, logins ORDER BY turn) > {timeout_seconds}
                 AND outcome IN ('ok', 'not_in_stock')
                THEN 'expired' ELSE outcome END AS outcome
    FROM (
        SELECT *,
               count(*) FILTER (NOT is_play AND outcome = 'ok')
                   OVER (PARTITION BY username ORDER BY turn) AS logins,
               if(is_play, sec, NULL) - last_value(if(outcome = 'ok', sec, NULL) IGNORE NULLS)
                   OVER (PARTITION BY username {_PRECEDING_ROWS}) AS pause
        FROM attributed
    )
    """


REPLAYED = f"""
{_ATTRIBUTED},
replayed AS MATERIALIZED ({_session_expiry_sql(7200)}),
successes AS (SELECT * FROM replayed WHERE outcome = 'ok' AND username IS NOT NULL)
"""

REPLAY_REQUESTS = f"""
WITH {REPLAYED} SELECT request_id, request_ts, action, username, outcome FROM replayed
"""

RESUME_REPLAY_FROM_STORE = f"""
WITH {REQUESTS}, {USERS},
applied AS (SELECT * FROM routed WHERE request_ts >= {DUMPED_AT}),
all_accounts AS (
    SELECT username, password, 0 AS turn, NULL AS session_id, last_active FROM stored_users
    UNION ALL
    SELECT username, password, turn, offered_session_id, request_ts
    FROM applied ANTI JOIN stored_users USING (username)
    WHERE action = 'signup' AND username IS NOT NULL AND password IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY turn) = 1
),
issues AS (
    SELECT session_id, turn, username AS owner FROM all_accounts
    UNION ALL SELECT session_id, 0, username FROM session_records
),
checked AS (
    SELECT r.*, CASE WHEN r.username IS NULL THEN 'missing_username'
                     WHEN r.password IS NULL THEN 'missing_password'
                     WHEN r.action = 'signup' AND r.turn > a.turn THEN 'username_exists'
                     WHEN a.turn IS NULL OR a.turn > r.turn THEN 'unknown_username'
                     WHEN a.password = r.password THEN 'ok'
                     ELSE 'wrong_password' END AS outcome
    FROM applied r LEFT JOIN all_accounts a ON r.username = a.username
    WHERE r.action IN ('signup', 'login')
),
owners AS (
    SELECT username AS owner, turn AS exists_from,
           if(last_active IS NOT NULL, turn,
              (SELECT min(c.turn) FROM checked c WHERE c.username = a.username AND outcome = 'ok')
           ) AS active_from
    FROM all_accounts a
),
attributed AS (
    SELECT {_COLUMNS}, username, outcome FROM checked
    UNION ALL
    SELECT NULL, NULL, 0, epoch(last_active)::BIGINT, NULL, false, NULL, username, 'ok'
    FROM stored_users
    UNION ALL
    SELECT {_COLUMNS}, if(is_play, owner, NULL),
           CASE WHEN NOT is_play OR owner IS NULL OR active_from < turn THEN {_OUTCOME_WITHOUT_EXPIRY}
                WHEN exists_from < turn THEN 'never_active'
                ELSE 'invalid_username' END
    FROM applied ASOF LEFT JOIN issues USING (session_id, turn) LEFT JOIN owners USING (owner)
    WHERE action NOT IN ('signup', 'login')
)
SELECT request_id, action, username, outcome FROM ({_session_expiry_sql(7200)}) WHERE turn > 0
"""

RESPONSE_MESSAGES = f"""
WITH {REPLAYED}
SELECT request_id, outcome,
       CASE WHEN outcome = 'ok' THEN
                CASE action WHEN 'default' THEN 'This is the default response!'
                            WHEN 'buy_item' THEN 'Bought a ' || path_arg || '!'
                            WHEN 'join_guild' THEN 'Joined a Guild!'
                            WHEN 'login' THEN 'Login successful! Welcome ' || username || '.'
                            WHEN 'signup' THEN 'Signup successful! Welcome ' || username || '.' END
            ELSE CASE action WHEN 'login' THEN 'Login Failed! '
                             WHEN 'signup' THEN 'Signup Failed! ' ELSE '' END
                || CASE outcome
                       WHEN 'no_cookie' THEN 'No active session found! Please login.'
                       WHEN 'invalid_session' THEN 'Invalid session! Please login.'
                       WHEN 'expired' THEN 'Expired user session! Please login.'
                       WHEN 'not_in_stock' THEN 'The store does not have that item in stock.'
                       WHEN 'missing_username' THEN 'Please provide a username.'
                       WHEN 'missing_password' THEN 'Please provide a password.'
                       WHEN 'unknown_username' THEN 'This username does not exist. Please signup.'
                       WHEN 'wrong_password' THEN 'This password is incorrect.'
                       WHEN 'username_exists' THEN 'This username already exists.' END
       END AS message
FROM replayed
"""

USER_STATE = f"""
WITH {REPLAYED}
SELECT username, min(request_ts) AS signup_ts,
       strftime(max(request_ts), '%Y-%m-%d %H:%M:%S') AS session_datetime,
       arg_max(path_arg, turn) FILTER (action = 'join_guild') AS guild,
       coalesce(string_agg(path_arg, ',' ORDER BY turn) FILTER (action = 'buy_item'), '') inventory,
       count(*) FILTER (action = 'buy_item') AS inventory_size
FROM successes GROUP BY username
"""

INVENTORY_COUNTS = f"""
WITH {REPLAYED}
SELECT username, path_arg AS item_type, count(*) AS quantity, min(request_ts) AS first_bought_ts,
       max(request_ts) AS last_bought_ts
FROM successes WHERE action = 'buy_item' GROUP BY ALL
"""

RUNNING_INVENTORY = f"""
WITH {REPLAYED}
SELECT request_id, username, path_arg AS item_type,
       string_agg(path_arg, ',') OVER so_far AS inventory, count(*) OVER so_far AS inventory_size
FROM successes WHERE action = 'buy_item'
WINDOW so_far AS (PARTITION BY username ORDER BY turn)
"""

REQUEST_OUTCOME_RATES = f"""
WITH {REPLAYED},
counted AS (
    SELECT request_ts::DATE AS request_date, action, outcome, count(*) AS requests,
           count(DISTINCT username) AS players
    FROM replayed GROUP BY ALL
)
SELECT *, requests / sum(requests) OVER (PARTITION BY request_date, action) AS share FROM counted
"""

EXPIRED_SESSION_RECOVERY = f"""
WITH {REPLAYED},
expired AS (SELECT * FROM replayed WHERE outcome = 'expired'),
logins AS (SELECT * FROM successes WHERE action = 'login')
SELECT arg_min(e.request_id, e.turn) AS first_request_id, e.username, min(e.request_ts) AS start_ts,
       count(*) FILTER (e.action = 'buy_item') AS rejected_buys,
       count(*) FILTER (e.action = 'join_guild') AS rejected_joins, min(l.request_ts) AS login_ts
FROM expired e ASOF LEFT JOIN logins l ON e.username = l.username AND e.turn < l.turn
GROUP BY e.username, l.turn
"""

SIGNUP_FUNNEL = f"""
WITH {REPLAYED},
first_buys AS (
    SELECT username, min(turn) AS turn, min(sec) AS sec FROM successes
    WHERE action = 'buy_item' GROUP BY username
),
next_joins AS (
    SELECT username, min(s.turn) AS turn FROM successes s JOIN first_buys b USING (username)
    WHERE action = 'join_guild' AND s.turn > b.turn GROUP BY username
),
returns AS (
    SELECT username, min(s.turn) AS turn FROM successes s JOIN next_joins j USING (username)
    WHERE action = 'login' AND s.turn > j.turn GROUP BY username
)
SELECT request_ts::DATE AS signup_date, count(*) AS signups, count(b.turn) AS bought,
       count(j.turn) AS then_joined, count(r.turn) AS then_returned,
       quantile_disc(b.sec - s.sec, 0.5) AS median_seconds_to_buy
FROM successes s
LEFT JOIN first_buys b USING (username)
LEFT JOIN next_joins j USING (username)
LEFT JOIN returns r USING (username)
WHERE action = 'signup' GROUP BY ALL
"""

RETENTION_COHORTS = f"""
WITH {REPLAYED},
weekly AS (SELECT username, action, date_trunc('week', request_ts)::DATE AS week FROM successes),
cohorts AS (
    SELECT username, week AS cohort_week, count(*) OVER (PARTITION BY week) AS cohort_size
    FROM weekly WHERE action = 'signup'
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
       count(DISTINCT username) AS active_accounts, active_accounts / cohort_size AS retention
FROM weekly JOIN cohorts USING (username) GROUP BY cohort_week, week_no, cohort_size
"""

_SWEEP_ROWS = " UNION ALL ".join(f"""
    SELECT {timeout_seconds} AS timeout_seconds,
           count(*) FILTER (outcome = 'ok' AND action = 'buy_item') AS accepted_buys,
           count(*) FILTER (outcome = 'ok' AND action = 'join_guild') AS accepted_joins,
           count(*) FILTER (outcome = 'expired') AS expired,
           count(*) FILTER (outcome = 'not_in_stock') AS not_in_stock,
           count(DISTINCT username) FILTER (outcome = 'expired') AS players_expired
    FROM ({_session_expiry_sql(timeout_seconds)})
    """ for timeout_seconds in (1800, 7200, 28_800, 86_400))
SESSION_TIMEOUT_SWEEP = f"WITH {_ATTRIBUTED} {_SWEEP_ROWS}"

# Recurse from each success to the next request of the same login that the day-wrap rule accepts.
ACTION_OUTCOMES_DAY_WRAP = f"""
WITH RECURSIVE {REPLAYED},
tries AS MATERIALIZED (
    SELECT *, count(*) FILTER (NOT is_play) OVER (PARTITION BY username ORDER BY turn) AS logins
    FROM attributed WHERE username IS NOT NULL AND outcome = 'ok'
),
chain (username, logins, turn, sec) AS (
    SELECT username, logins, turn, sec FROM tries WHERE NOT is_play
    UNION ALL
    SELECT username, logins, min(t.turn), min(t.sec)
    FROM chain c JOIN tries t USING (username, logins)
    WHERE t.turn > c.turn AND (t.sec - c.sec) % 86400 <= 7200 GROUP BY username, logins
)
SELECT a.request_id, a.action, a.username, a.sec - c.sec AS idle_seconds,
       if(idle_seconds % 86400 > 7200, 'expired', a.outcome) AS outcome,
       r.outcome AS intended_outcome
FROM attributed a ASOF LEFT JOIN chain c ON a.username = c.username AND a.turn > c.turn
JOIN replayed r ON a.request_id = r.request_id
WHERE a.is_play
"""

_PUBLISHED = f"""
{REPLAYED}, {HEADERS},
overlays AS (SELECT request_id, map(list(name), list(value)) AS sent FROM headers GROUP BY ALL),
accepted AS (
    SELECT *, action = 'buy_item' AS is_buy, action = 'join_guild' AS is_join,
           action IN ('signup', 'login') AND sent['user_info'] IS NULL AS has_info,
           count(*) FILTER (action = 'buy_item') OVER so_far AS held,
           last_value(if(action = 'join_guild', path_arg, NULL) IGNORE NULLS) OVER so_far AS guild
    FROM replayed LEFT JOIN overlays USING (request_id)
    WHERE outcome = 'ok' AND action <> 'status'
    WINDOW so_far AS (PARTITION BY username ORDER BY turn)
),
published AS (
    SELECT request_id, request_ts AS msg_ts, coalesce(sent['event_type'], action) AS event_type,
           coalesce(sent['username'], if(is_play, username, NULL)) AS username,
           coalesce(sent['item_type'], if(is_buy, path_arg, NULL)) AS item_type,
           coalesce(sent['item_quality'], if(is_buy, 'common', NULL)) AS item_quality,
           coalesce(sent['guild_name'], if(is_join, path_arg, NULL)) AS guild_name,
           coalesce(sent['return_code'], if(action = 'signup', '0', NULL)) AS return_code,
           if(has_info, strftime(request_ts, '%Y-%m-%d %H:%M:%S'), NULL) AS info_session_datetime,
           if(has_info, guild, NULL) AS info_guild,
           if(has_info OR is_buy AND sent['inventory'] IS NULL, held, NULL) AS inventory_size,
           list_unique(['event_type'] || coalesce(map_keys(sent), []) || CASE action
               WHEN 'buy_item' THEN ['username', 'item_type', 'item_quality', 'inventory']
               WHEN 'join_guild' THEN ['username', 'guild_name']
               WHEN 'login' THEN ['user_info']
               WHEN 'signup' THEN ['user_info', 'return_code']
               ELSE [] END)::BIGINT AS field_count
    FROM accepted
)
"""

PUBLISH_EVENTS = f"WITH {_PUBLISHED} SELECT * FROM published"

SPOOFED_EVENT_FIELDS = f"""
WITH {REPLAYED}, {HEADERS}
SELECT request_id, request_ts, username, name AS field_name,
       CASE WHEN name = 'event_type' THEN action
            WHEN name = 'username' AND is_play THEN username
            WHEN name = 'item_type' AND action = 'buy_item' THEN path_arg
            WHEN name = 'item_quality' AND action = 'buy_item' THEN 'common'
            WHEN name = 'guild_name' AND action = 'join_guild' THEN path_arg
            WHEN name = 'return_code' AND action = 'signup' THEN '0' END AS true_value,
       value AS published_value
FROM replayed JOIN headers USING (request_id)
WHERE outcome = 'ok' AND action <> 'status' AND true_value IS DISTINCT FROM value
  AND name IN ('event_type', 'username', 'item_type', 'item_quality', 'guild_name', 'return_code')
"""

REQUESTS_TO_EVENT_TABLES = f"""
WITH {_PUBLISHED}
SELECT CASE event_type WHEN 'buy_item' THEN 'events_buy' WHEN 'join_guild' THEN 'events_guild'
                       ELSE 'events_user' END AS table_name,
       msg_ts::DATE AS event_date, event_type,
       if(event_type = 'buy_item', item_type, NULL) AS item_type, count(*) AS events,
       count(DISTINCT username) FILTER (event_type IN ('buy_item', 'join_guild')) AS players
FROM published WHERE event_type IN ('buy_item', 'join_guild', 'signup', 'login') GROUP BY ALL
"""

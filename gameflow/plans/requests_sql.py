"""DuckDB SQL for the request jobs, plus the request-parsing CTEs shared with other queries."""

from gameflow.plans.topic_sql import SESSION_ID

_CONTINUATION_BYTE = "(?:%[89ab][0-9a-f])"
# Matches a percent-encoded UTF-8 character, a malformed one's longest valid prefix, or plain text.
_URL_TOKEN_PATTERN = "(?is)" + "|".join(
    [
        f"%(?:c[2-9a-f]|d[0-9a-f]){_CONTINUATION_BYTE}",
        f"%(?:e0%[ab]|ed%[89]|e[1-9a-cef]%[89ab])[0-9a-f]{_CONTINUATION_BYTE}?",
        f"%(?:f0%[9ab]|f4%8|f[1-3]%[89ab])[0-9a-f]{_CONTINUATION_BYTE}{{0,2}}",
        "%[0-9a-f]{2}",
        "[^%]+",
        "%",
    ]
)


def decoded(expr: str) -> str:
    """Return SQL that percent-decodes ``expr``, replacing invalid bytes with U+FFFD."""
    tokens = f"regexp_extract_all({expr}, '{_URL_TOKEN_PATTERN}')"
    decode_token = "lambda piece: coalesce(try(url_decode(piece)), chr(65533))"
    decoded_tokens = f"list_transform({tokens}, {decode_token})"
    return f"coalesce(try(url_decode({expr})), array_to_string({decoded_tokens}, ''))"


def query_parameter(name: str) -> str:
    """Return SQL for the URL-encoded value of the first ``name`` parameter in ``pairs``."""
    pair_key = decoded("split_part(pair, '=', 1)")
    first_match = f"list_filter(pairs, lambda pair: {pair_key} = '{name}')[1]"
    return f"regexp_extract({first_match}, '(?s)=(.*)', 1)"


ORDER_BY_REQUEST = "ORDER BY request_ts, request_id"
QUERY_PAIRS = (
    r"string_split(replace(regexp_extract(url, '(?s)\?(.*)', 1), '+', ' '), '&')"
)
ACTION = """
    CASE WHEN path = '/' THEN 'default'
         WHEN path IN ('/login', '/signup', '/status') THEN path[2:]
         WHEN regexp_full_match(path, '/buy/[^/]+') THEN 'buy_item'
         WHEN regexp_full_match(path, '/join_guild/[^/]+') THEN 'join_guild'
         ELSE 'none' END
"""

REQUESTS = f"""
split_urls AS (
    SELECT *, row_number() OVER ({ORDER_BY_REQUEST}) AS turn,
           {decoded("split_part(url, '?', 1)")} AS path,
           {QUERY_PAIRS} AS pairs
    FROM (SELECT DISTINCT * FROM api_requests)
),
escaped AS MATERIALIZED (
    SELECT *, {query_parameter("username")} AS raw_username, {query_parameter("password")} AS raw_password,
           {ACTION} AS action
    FROM split_urls
),
routed AS MATERIALIZED (
    SELECT *, action IN ('buy_item', 'join_guild') AS is_play,
           CASE WHEN is_play THEN split_part(path, '/', 3) END AS path_arg,
           {decoded("raw_username")} AS username, {decoded("raw_password")} AS password,
           {SESSION_ID} AS session_id, floor(epoch_us(request_ts) / 1000000)::BIGINT AS sec
    FROM escaped
),
accounts AS (
    SELECT * FROM routed
    WHERE action = 'signup' AND username IS NOT NULL AND password IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY turn) = 1
),
attempts AS (
    SELECT r.*, a.request_ts AS account_ts,
           CASE WHEN r.username IS NULL THEN 'missing_username'
                WHEN r.password IS NULL THEN 'missing_password'
                WHEN r.action = 'signup' AND r.turn > a.turn THEN 'username_exists'
                WHEN a.turn IS NULL OR a.turn > r.turn THEN 'unknown_username'
                WHEN a.password <> r.password THEN 'wrong_password'
                ELSE 'ok' END AS outcome
    FROM routed r LEFT JOIN accounts a ON r.username = a.username
    WHERE r.action IN ('signup', 'login')
)
"""

ROUTE_REQUESTS = f"""
WITH {REQUESTS}
SELECT request_id, request_ts, action, path_arg, username, password IS NOT NULL AS has_password,
       session_id
FROM routed
"""

SIGNUP_OUTCOMES = f"""
WITH {REQUESTS}
SELECT request_id, request_ts, username, outcome, if(outcome = 'ok', '0', '1') AS return_code,
       if(outcome = 'ok', offered_session_id, NULL) AS session_id
FROM attempts WHERE action = 'signup'
"""

LOGIN_OUTCOMES = f"""
WITH {REQUESTS}
SELECT request_id, request_ts, username, outcome,
       if(outcome IN ('ok', 'wrong_password'), account_ts, NULL) AS signup_ts
FROM attempts WHERE action = 'login'
"""

SESSION_MAP = f"""
WITH {REQUESTS}
SELECT offered_session_id AS session_id, arg_max(username, turn) AS username,
       max(request_ts) AS created_ts, count(*) AS times_issued
FROM accounts WHERE offered_session_id IS NOT NULL GROUP BY offered_session_id
"""

RESOLVE_SESSIONS = f"""
WITH {REQUESTS}
SELECT r.request_id, r.session_id, list(a.username ORDER BY a.turn DESC)[1] AS username,
       max(a.request_ts) AS issued_ts,
       list(a.username ORDER BY a.turn DESC)[2] AS previous_username
FROM routed r LEFT JOIN accounts a ON r.session_id = a.offered_session_id AND a.turn < r.turn
WHERE r.is_play GROUP BY r.request_id, r.session_id
"""

HEADERS = """
header_lists AS (
    SELECT request_id,
           [{header_name: 'Host', header_value: host},
            {header_name: 'User-Agent', header_value: user_agent},
            {header_name: 'Accept', header_value: accept},
            {header_name: 'Cookie', header_value: cookie}] || coalesce(extra_headers, []) AS sent
    FROM routed
),
headers AS (
    SELECT request_id, header.header_name AS name, arg_max(header.header_value, place) AS value
    FROM (SELECT request_id, unnest(sent) AS header, generate_subscripts(sent, 1) AS place
          FROM header_lists)
    WHERE header.header_name IS NOT NULL AND header.header_value IS NOT NULL
    GROUP BY ALL
)
"""

MERGE_REQUEST_HEADERS = f"""
WITH {REQUESTS}, {HEADERS},
payload AS (
    UNPIVOT (
        SELECT request_id, action AS event_type,
               if(action = 'buy_item', path_arg, NULL) AS item_type,
               if(action = 'buy_item', 'common', NULL) AS item_quality,
               if(action = 'join_guild', path_arg, NULL) AS guild_name
        FROM routed
    ) ON COLUMNS(* EXCLUDE (request_id)) INTO NAME name VALUE original
)
SELECT request_id,
       string_agg(name || '=' || coalesce(value, original), chr(10) ORDER BY name) AS merged_fields,
       count(*) AS field_count, count(value || original) AS overridden
FROM payload FULL JOIN headers USING (request_id, name)
WHERE request_id IN (SELECT request_id FROM routed WHERE action NOT IN ('none', 'status'))
GROUP BY ALL
"""

FAILED_LOGIN_BURSTS = f"""
WITH {REQUESTS},
logins AS (SELECT * FROM attempts WHERE action = 'login' AND client_ip IS NOT NULL),
paused AS (
    SELECT *, epoch_us(request_ts)
              - epoch_us(lag(request_ts) OVER (PARTITION BY client_ip ORDER BY turn)) AS pause
    FROM logins WHERE outcome IN ('wrong_password', 'unknown_username')
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY client_ip ORDER BY turn) burst
    FROM paused
),
bursts AS (
    SELECT client_ip, min(request_ts) AS start_ts, max(request_ts) AS end_ts,
           count(*) AS failures, count(DISTINCT username) AS usernames
    FROM numbered GROUP BY client_ip, burst HAVING count(*) >= 5
)
SELECT *, EXISTS (
    FROM logins l WHERE l.client_ip = bursts.client_ip AND l.outcome = 'ok'
    AND l.request_ts BETWEEN start_ts AND end_ts + INTERVAL 300 SECONDS
) AS got_in
FROM bursts
"""

SCRIPTED_SESSIONS = f"""
WITH {REQUESTS},
rated AS (
    SELECT session_id, request_ts, count(*) OVER (
        PARTITION BY session_id ORDER BY epoch_us(request_ts)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS rate
    FROM routed WHERE session_id IS NOT NULL
)
SELECT session_id, count(*) AS requests, max(rate) AS peak_per_minute,
       first(request_ts ORDER BY rate DESC, request_ts) AS peak_ts, max(rate) >= 30 AS is_scripted
FROM rated GROUP BY session_id
"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE {REQUESTS},
uses AS (
    SELECT DISTINCT username, client_ip FROM attempts
    WHERE outcome = 'ok' AND client_ip IS NOT NULL
),
links AS (
    SELECT DISTINCT a.username, b.username AS other FROM uses a JOIN uses b USING (client_ip)
),
reached (username, origin) AS (
    SELECT username, username FROM accounts
    WHERE username NOT IN (SELECT username FROM links WHERE other < username)
    UNION
    SELECT other, origin FROM reached JOIN links USING (username) WHERE origin < other
)
SELECT username, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM uses WHERE uses.username = reached.username) AS addresses
FROM reached GROUP BY username
"""

# Exact counts used to validate the approximate heavy-hitter results.
CLIENT_VOLUMES = f"""
SELECT dimension, client_value, count(*) AS true_rows,
       (sum(count(*)) OVER (PARTITION BY dimension))::BIGINT AS total_rows
FROM (UNPIVOT (SELECT client_ip, host, {SESSION_ID} AS session_id FROM api_requests)
      ON COLUMNS(*) INTO NAME dimension VALUE client_value)
GROUP BY dimension, client_value
"""

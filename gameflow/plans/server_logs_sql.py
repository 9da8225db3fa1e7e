"""DuckDB SQL for the access log jobs."""

from gameflow.plans.dumps_sql import USERS
from gameflow.plans.requests_sql import ACTION, QUERY_PAIRS, decoded, query_parameter

PARSE_ACCESS_LOG = r"""
WITH matched AS (
    SELECT line_id, server_name, regexp_extract(
        line_text,
        '^(\S+) - - \[(\d\d/[A-Z][a-z][a-z]/\d{4} \d\d:\d\d:\d\d)\] '
        || '"([A-Z]+) (\S+) HTTP/(\d\.\d)" (\d{3}) -$',
        ['address', 'clock', 'verb', 'target', 'version', 'code']) AS part
    FROM access_log
)
SELECT line_id, server_name, part.address AS client_ip,
       try_strptime(part.clock, '%d/%b/%Y %H:%M:%S')::TIMESTAMPTZ AS logged_ts, part.verb AS method,
       split_part(part.target, '?', 1) AS path, part.version AS http_version,
       try_cast(part.code AS INTEGER) AS status
FROM matched WHERE logged_ts IS NOT NULL AND part.clock NOT LIKE '%/0000 %'
"""


def _throughput_sql(source_sql: str, group_by: str) -> str:
    return f"""
SELECT {group_by}, count(*) AS requests, count(DISTINCT client_ip) AS clients,
       count(*) FILTER (status // 100 = 4) AS client_errors,
       count(*) FILTER (status // 100 = 5) AS server_errors, max(together) AS peak_per_second,
       first(logged_ts ORDER BY together DESC, logged_ts) AS peak_ts
FROM (SELECT *, count(*) OVER (PARTITION BY {group_by}, logged_ts) AS together FROM ({source_sql}))
GROUP BY ALL
"""


ACCESS_LOG_THROUGHPUT = _throughput_sql(
    f"SELECT *, date_trunc('hour', logged_ts) AS hour_start FROM ({PARSE_ACCESS_LOG})",
    "server_name, hour_start",
)

ENDPOINT_THROUGHPUT = _throughput_sql(
    f"""SELECT *, logged_ts::DATE AS log_date, {ACTION} AS action
        FROM (SELECT * REPLACE ({decoded("path")} AS path) FROM ({PARSE_ACCESS_LOG}))""",
    "log_date, action",
)

EXPOSED_PASSWORDS = rf"""
WITH {USERS},
queries AS (SELECT unnest(regexp_extract_all(line_text, '\?\S*')) AS url FROM access_log),
escaped AS MATERIALIZED (
    SELECT {query_parameter("username")} AS raw_name, {query_parameter("password")} AS raw_password
    FROM (SELECT {QUERY_PAIRS} AS pairs FROM queries)
),
shown AS (SELECT {decoded("raw_name")} AS username, {decoded("raw_password")} AS tried FROM escaped)
SELECT username, count(*) AS times_logged, count(DISTINCT tried) AS passwords_logged,
       bool_or(tried = password) IS TRUE AS needs_reset
FROM shown JOIN stored_users USING (username) WHERE tried IS NOT NULL GROUP BY username
"""

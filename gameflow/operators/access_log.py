"""Parse and analyze the API servers' access logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow.functions.clock import parse_utc_text, utc_date, utc_hour
from gameflow.functions.text import prevent_inlining, map_lookup
from gameflow.operators.joins import salted_join
from gameflow.operators.routing import with_action, with_credentials

# For example: 10.0.1.9 - - [04/Mar/2025 17:06:58] "GET /buy/rope HTTP/1.1" 200 -
_REQUEST_LINE_PATTERN = r'^\S+ - - \[\d\d/[A-Z][a-z]{2}/\d{4} \d\d:\d\d:\d\d\] "[A-Z]+ \S+ HTTP/\d\.\d" \d{3} -\z'
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

REQUEST_COLUMNS = (
    *("line_id", "server_name", "client_ip", "logged_ts"),
    *("method", "path", "http_version", "status"),
)


def parse_lines(log: DataFrame) -> DataFrame:
    """Parse each line into an ``is_request`` flag and either request fields or ``rejected_text``.

    Query strings can contain passwords, so they are stripped from both valid and rejected rows.
    """
    tokens = F.when(
        F.col("line_text").rlike(_REQUEST_LINE_PATTERN), F.split("line_text", " ")
    )
    month_numbers = {
        name: f"{number:02d}" for number, name in enumerate(_MONTHS, start=1)
    }
    timestamp_text = F.concat(
        F.expr("right(words[3], 4) || '-'"),
        map_lookup(F.expr("substr(words[3], 5, 3)"), month_numbers),
        F.expr("'-' || substr(words[3], 2, 2) || ' ' || left(words[4], 8)"),
    )
    redacted_line = r"regexp_replace(line_text, r'\?\S*', '')"
    return (
        log.withColumn("words", prevent_inlining(tokens))
        .withColumn("logged_ts", parse_utc_text(timestamp_text))
        .selectExpr(
            "line_id",
            "server_name",
            "words[0] AS client_ip",
            "logged_ts",
            "substr(words[5], 2) AS method",
            "substring_index(words[6], '?', 1) AS path",
            "substr(words[7], 6, 3) AS http_version",
            "int(words[8]) AS status",
            f"IF(logged_ts IS NULL, {redacted_line}, NULL) AS rejected_text",
            "logged_ts IS NOT NULL AS is_request",
        )
    )


def get_request_lines(parsed: DataFrame) -> DataFrame:
    """Return the well-formed request lines from the output of ``parse_lines``."""
    return parsed.filter("is_request").select(*REQUEST_COLUMNS)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return truncated or concatenated lines, lines with invalid dates, and non-request output."""
    return parsed.filter("NOT is_request").select(
        "line_id", "server_name", "rejected_text"
    )


def hourly_throughput(requests: DataFrame) -> DataFrame:
    """Compute request, client and error counts and the peak request rate per server and hour."""
    with_hour = requests.withColumn("hour_start", utc_hour("logged_ts"))
    return _aggregate_throughput(with_hour, "server_name", "hour_start")


def endpoint_throughput(requests: DataFrame) -> DataFrame:
    """Compute throughput metrics per day and game action across all servers."""
    with_date = requests.withColumns(
        {"log_date": utc_date("logged_ts"), "url": F.col("path")}
    )
    return _aggregate_throughput(with_action(with_date), "log_date", "action")


def exposed_passwords(log: DataFrame, users: DataFrame) -> DataFrame:
    """Find accounts with a password in the log and flag those where it matches the stored digest.

    Malformed lines can also leak credentials, so query strings anywhere in a line are checked.
    """
    query_strings = log.selectExpr(
        r"explode(regexp_extract_all(line_text, r'\?\S*', 0)) AS url"
    )
    logged_digests = (
        with_credentials(query_strings)
        .groupBy("username", F.expr("password_digest AS shown_digest"))
        .agg(F.expr("count(password_digest) AS times"))
        .filter("times > 0")
    )
    return (
        salted_join(
            logged_digests,
            users.select("username", "password_digest"),
            "username",
            how="inner",
        )
        .groupBy("username")
        .agg(
            F.expr("sum(times) AS times_logged"),
            F.expr("count(*) AS passwords_logged"),
            F.expr("count_if(shown_digest = password_digest) > 0 AS needs_reset"),
        )
    )


def _aggregate_throughput(requests: DataFrame, *group_cols: str) -> DataFrame:
    """Count per second and per client in one pass with grouping sets, then roll up to each group."""
    grouping_sets = [[*group_cols, "logged_ts"], [*group_cols, "client_ip"]]
    counts = requests.groupingSets(
        grouping_sets, *group_cols, "logged_ts", "client_ip"
    ).agg(
        F.expr("count(*) AS lines"),
        F.expr("count_if(status BETWEEN 400 AND 499) AS client_errors"),
        F.expr("count_if(status BETWEEN 500 AND 599) AS server_errors"),
    )
    per_second_filter = "FILTER (WHERE logged_ts IS NOT NULL)"
    return counts.groupBy(*group_cols).agg(
        F.expr(f"sum(lines) {per_second_filter} AS requests"),
        F.expr("count(client_ip) AS clients"),
        F.expr(f"sum(client_errors) {per_second_filter} AS client_errors"),
        F.expr(f"sum(server_errors) {per_second_filter} AS server_errors"),
        F.expr(f"max(lines) {per_second_filter} AS peak_per_second"),
        F.expr(
            f"min_by(logged_ts, struct(-lines, logged_ts)) {per_second_filter} AS peak_ts"
        ),
    )

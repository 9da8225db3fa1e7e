"""Request log jobs that don't depend on the idle timeout: routing, accounts, sessions and abuse."""

from pyspark.sql import DataFrame, SparkSession

from gameflow.operators import abuse, accounts, publishing, routing, sketches
from gameflow.operators.routing import route, with_session_id
from gameflow.plans.defaults import resolve_output_folder
from gameflow.sources.tables import api_requests, save


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each request's action, path argument, username and session id."""
    return routing.describe_requests(api_requests(spark, data_dir))


def signup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signup's outcome. Only the first complete signup per username succeeds."""
    return accounts.signup_outcomes(route(api_requests(spark, data_dir)))


def login_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each login against the accounts that existed at request time."""
    return accounts.login_outcomes(route(api_requests(spark, data_dir)))


def session_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a lookup table of each session id's latest owner and how many times it was issued."""
    sessions = accounts.get_latest_session_owners(
        accounts.get_first_signups(route(api_requests(spark, data_dir)))
    )
    return save(sessions, f"{resolve_output_folder(spark, output)}/sessions")


def resolve_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase or guild join to the owner of its session id at request time."""
    return accounts.resolve_sessions(route(api_requests(spark, data_dir)))


def merge_request_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each request's headers into its payload and count the overwritten fields."""
    return publishing.header_overrides(route(api_requests(spark, data_dir)))


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed logins per IP address and report whether a login succeeded."""
    return abuse.failed_login_bursts(route(api_requests(spark, data_dir)))


def scripted_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's peak requests per minute to detect scripted clients."""
    return abuse.detect_scripted_sessions(
        with_session_id(api_requests(spark, data_dir))
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared IP addresses, such as households and multi-account rings."""
    return abuse.linked_accounts(route(api_requests(spark, data_dir)))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: IP addresses, hosts and sessions with at least 1% of requests."""
    requests = with_session_id(api_requests(spark, data_dir))
    return sketches.find_heavy_hitters(requests, ["client_ip", "host", "session_id"])

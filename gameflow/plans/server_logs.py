"""Jobs that process the API servers' access log."""

from pyspark.sql import DataFrame, SparkSession

from gameflow.operators import access_log
from gameflow.operators.store import typed_users
from gameflow.plans.defaults import resolve_output_folder
from gameflow.sources import tables


def parse_access_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the parsed log, partitioning unparsable lines separately, and return request lines."""
    parsed_df = access_log.parse_lines(tables.access_log(spark, data_dir))
    path = f"{resolve_output_folder(spark, output)}/log_lines"
    return access_log.get_request_lines(
        tables.save(parsed_df, path, partition_by="is_request")
    )


def access_log_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request volume, peak requests per second and error counts per server."""
    parsed_df = access_log.parse_lines(tables.access_log(spark, data_dir))
    return access_log.hourly_throughput(access_log.get_request_lines(parsed_df))


def endpoint_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, peak requests per second and errors per game action across servers."""
    parsed_df = access_log.parse_lines(tables.access_log(spark, data_dir))
    return access_log.endpoint_throughput(access_log.get_request_lines(parsed_df))


def exposed_passwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with passwords exposed in logged URLs and flag those that need a reset."""
    users_df = typed_users(tables.user_records(spark, data_dir))
    return access_log.exposed_passwords(tables.access_log(spark, data_dir), users_df)

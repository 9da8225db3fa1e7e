"""Readers for the game's raw tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow import schemas
from gameflow.sources.topic import FolderTopic


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unvalidated game API requests. Rows with the same ``request_id`` are duplicates."""
    return spark.read.schema(schemas.API_REQUESTS).parquet(
        f"{data_dir}/api_requests.parquet"
    )


def request_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the time at which each delivery of a request reached the live validator."""
    path = f"{data_dir}/request_arrivals.parquet"
    return spark.read.schema(schemas.REQUEST_ARRIVALS).parquet(path)


def captured_topic(data_dir: str) -> FolderTopic:
    """Return the captured event topic, which supports batch and streaming reads."""
    return FolderTopic(f"{data_dir}/topic_records.parquet")


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records of the captured event topic, including malformed ones."""
    return captured_topic(data_dir).read(spark)


def user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read users and their JSON records from a game store dump."""
    return spark.read.schema(schemas.USER_RECORDS).parquet(
        f"{data_dir}/user_records.parquet"
    )


def session_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read session ids and their owners from a game store dump."""
    return spark.read.schema(schemas.SESSION_RECORDS).parquet(
        f"{data_dir}/session_records.parquet"
    )


def store_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a raw game store dump, in which users and sessions share one key space."""
    return spark.read.schema(schemas.STORE_ENTRIES).parquet(
        f"{data_dir}/store_entries.parquet"
    )


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API servers' access log lines."""
    return spark.read.schema(schemas.ACCESS_LOG).parquet(
        f"{data_dir}/access_log.parquet"
    )


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop's item catalog."""
    return spark.read.schema(schemas.ITEM_CATALOG).parquet(
        f"{data_dir}/item_catalog.parquet"
    )


def save(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fail if ``path`` already exists."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    null_struct = F.lit(None).cast(f"struct<{schema}>")
    return spark.range(0).select(null_struct.alias("row")).select("row.*").limit(0)

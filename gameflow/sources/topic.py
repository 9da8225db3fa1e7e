"""The event topic, backed by either Kafka or a folder of Parquet files.

Both read and write rows matching ``schemas.TOPIC_RECORDS``, so jobs are independent of the backend.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow import game, schemas
from gameflow.sources import batch_folders, files

# Spark's Kafka sink can't set a record's timestamp, so it is sent in this header, in microseconds.
TIMESTAMP_HEADER = "event_micros"

_HEADER_TIMESTAMP_TEXT = f"string(get(filter(headers, header -> header.key = '{TIMESTAMP_HEADER}'), 0).value)"
_HEADER_TIMESTAMP = f"timestamp_micros(try_cast({_HEADER_TIMESTAMP_TEXT} AS bigint))"
_BATCHES_PER_FOLDER = 1000
# Events repeat their keys and inventories, which zstd compresses well even at its fastest level.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

# Maps each topic record column to a SQL expression over the Kafka connector's columns.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "topic": "topic",
    "msg_key": "key",
    "msg_value": "value",
    "msg_ts": f"coalesce({_HEADER_TIMESTAMP}, timestamp)",
    "ts_type": f"IF({_HEADER_TIMESTAMP} IS NULL, timestampType, 0)",
}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or an append-only folder of Parquet files."""

    path: str
    files_per_batch: int | None = None

    @classmethod
    def create(cls, spark: SparkSession, folder: str) -> "FolderTopic":
        """Open the topic in ``folder``, creating it if needed so an empty topic can be read."""
        files.make_folder(spark, folder)
        return cls(folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available records."""
        return spark.read.schema(schemas.TOPIC_RECORDS).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic, starting from the earliest record."""
        return stream_folder(
            spark, self.path, schemas.TOPIC_RECORDS, self.files_per_batch
        )

    def publish(self, df: DataFrame, producer: str, batch_id: int = 0) -> None:
        """Append a batch of records atomically. Idempotent per ``producer`` and ``batch_id``."""
        producer_folder = (
            f"{self.path}/producer-{sha256(producer.encode()).hexdigest()[:16]}"
        )
        # Consumers track individual files, which rules out compaction. Subfolders keep each
        # directory listing short.
        folder = f"{producer_folder}/{batch_id // _BATCHES_PER_FOLDER}"
        batch_folders.commit(df, folder, batch_id, **_PARQUET_OPTIONS)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Spark's Kafka connector must be on the classpath.

    ``options``, such as ``startingOffsets`` or ``kafka.security.protocol``, are passed to the
    connector.
    """

    servers: str
    name: str = game.TOPIC_NAME
    records_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read every partition from its earliest to its latest offset."""
        return _from_kafka(
            spark.read.load(format="kafka", **self._source_options(spark))
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offsets, unless resuming from a checkpoint."""
        limit = (
            {"maxOffsetsPerTrigger": self.records_per_batch}
            if self.records_per_batch
            else {}
        )
        options = self._source_options(spark) | limit
        return _from_kafka(spark.readStream.load(format="kafka", **options))

    def publish(self, df: DataFrame, producer: str, batch_id: int = 0) -> None:
        """Send records at least once, keeping their timestamps but not partitions or offsets."""
        header = f"struct('{TIMESTAMP_HEADER}' AS key, binary(string(unix_micros(msg_ts))) AS value)"
        messages_df = df.selectExpr(
            "msg_key key", "msg_value value", f"array({header}) headers"
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages_df.write.save(format="kafka", mode="append", **options)

    def _source_options(self, spark: SparkSession) -> dict[str, str | int]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Split offset ranges so that a topic with few partitions still uses every core.
            "minPartitions": spark.sparkContext.defaultParallelism,
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def open_topic(address: str, batch_limit: int | None = None) -> Topic:
    """Open the topic at ``kafka://host:port[,...]/name[?option=value&...]`` or at a folder path.

    ``batch_limit`` is the maximum number of records (Kafka) or files (folder) per micro-batch.
    """
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address, batch_limit)
    name = url.path.strip("/") or game.TOPIC_NAME
    return KafkaTopic(url.netloc, name, batch_limit, dict(parse_qsl(url.query)))


def stream_folder(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _from_kafka(messages_df: DataFrame) -> DataFrame:
    return messages_df.select(
        *[F.expr(sql).alias(name) for name, sql in _KAFKA_COLUMNS.items()]
    )

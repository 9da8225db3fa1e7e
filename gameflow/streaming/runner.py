"""Helpers for running streaming queries, and the base class for jobs that maintain live tables."""

import zlib
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gameflow import game
from gameflow.sources import scratch

# The keyword argument passed to ``DataStreamWriter.trigger``.
Trigger = Mapping[str, str | bool]


def every(seconds: float) -> Trigger:
    """Return a processing-time trigger that fires at this interval until the query is stopped."""
    return {"processingTime": f"{seconds} seconds"}


DEFAULT_TRIGGER = every(game.TRIGGER_SECONDS)
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def start(
    writer: DataStreamWriter, name: str, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query, or resume it if ``checkpoint`` has been used before."""
    unique_name = f"{name}_{zlib.crc32(checkpoint.encode()):08x}"
    return writer.trigger(**trigger).start(
        queryName=unique_name, checkpointLocation=checkpoint
    )


def await_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has committed all data that arrived before this call."""
    # The first wait can return early if a trigger polled the source just before the call.
    query.processAllAvailable()
    query.processAllAvailable()


def get_time_range_micros(df: DataFrame, ts_column: str) -> tuple[int, int]:
    """Return the minimum and maximum of a timestamp column, in microseconds since the epoch."""
    return tuple(
        df.select(
            F.unix_micros(F.min(ts_column)), F.unix_micros(F.max(ts_column))
        ).first()
    )


class LiveJob(ABC):
    """Base class for streaming jobs that update tables in a folder, one micro-batch at a time.

    Each batch is staged once and passed to ``apply`` as a static DataFrame, so jobs can reuse the
    batch operators and their skew handling. Staged data is deleted when the batch ends.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Transform the source stream into the rows that are passed to ``apply``."""

    @abstractmethod
    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Write a non-empty micro-batch to the tables. Implementations must be idempotent."""

    def start(
        self, source_df: DataFrame, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the job on the stream ``source_df``."""
        writer = self.prepare(source_df).writeStream.outputMode(self.output_mode)
        return start(
            writer.foreachBatch(self._run_batch),
            type(self).__name__,
            checkpoint,
            trigger,
        )

    def catch_up(self, source_df: DataFrame, checkpoint: str) -> None:
        """Process all data that has arrived on ``source_df`` since the checkpoint, then stop."""
        self.start(source_df, checkpoint, AVAILABLE_NOW_TRIGGER).awaitTermination()

    def _run_batch(self, df: DataFrame, batch_id: int) -> None:
        with scratch.scope(self.spark):
            # Use the job's session, since the stream's may have adaptive query execution disabled.
            staged_df = scratch.stage(df, self.spark)
            if not staged_df.isEmpty():
                self.apply(staged_df, batch_id)

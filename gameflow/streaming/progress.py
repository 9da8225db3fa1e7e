"""A table of per-batch progress metrics for each streaming job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gameflow.sources.live_tables import AppendTable

# The fields of Spark's progress report that are persisted.
_PROGRESS_SCHEMA = """
    runId string, batchId bigint, timestamp timestamp, numInputRows bigint,
    inputRowsPerSecond double, processedRowsPerSecond double, durationMs map<string, bigint>,
    sources array<struct<description: string, startOffset: string, endOffset: string>>,
    sink struct<description: string>
"""
# Maps each output column to its data type and its field path in the report.
_COLUMNS = {
    "run_id": ("string", "runId"),
    "batch_id": ("bigint", "batchId"),
    "started_ts": ("timestamp", "timestamp"),
    "input_rows": ("bigint", "numInputRows"),
    "input_rows_per_second": ("double", "inputRowsPerSecond"),
    "processed_rows_per_second": ("double", "processedRowsPerSecond"),
    "duration_ms": ("bigint", "durationMs['triggerExecution']"),
    "phase_ms": ("map<string, bigint>", "durationMs"),
    "source": ("string", "sources[0].description"),
    "start_offset": ("string", "sources[0].startOffset"),
    "end_offset": ("string", "sources[0].endOffset"),
    "sink": ("string", "sink.description"),
}


class ProgressLog:
    """Persists progress reports of completed batches, since Spark retains only the most recent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = [f"{name} {data_type}" for name, (data_type, _) in _COLUMNS.items()]
        self._table = AppendTable(
            spark, path, ", ".join(["table_name string", *columns])
        )
        self._last_batch: dict[str, int] = {}

    def poll(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Log the batches that each table's query has completed since the last poll."""
        completed = [
            (name, report)
            for name, query in queries.items()
            for report in query.recentProgress
            if report.batchId > self._last_batch.get(report.runId, -1)
            and "addBatch" in report.durationMs
        ]
        if not completed:
            return
        entries = F.lit([[name, report.json] for name, report in completed])
        raw_df = self._table.spark.tvf.explode(entries).toDF("note")
        df = raw_df.withColumn(
            "report", F.from_json(F.expr("note[1]"), _PROGRESS_SCHEMA)
        ).selectExpr(
            "note[0] AS table_name",
            *[
                f"report.{field_path} AS {name}"
                for name, (_, field_path) in _COLUMNS.items()
            ],
        )
        self._table.append(self._table.next_batch_id(), df)
        self._last_batch |= {report.runId: report.batchId for _, report in completed}

    def read(self) -> DataFrame:
        """Read the progress log, with one row per job and batch."""
        return self._table.read()

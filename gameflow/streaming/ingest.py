"""Streaming ingestion from the topic into the event tables.

Each table has its own query and checkpoint, so it can stop and resume independently.
Spark's file sink records each committed batch in a metadata log, which gives exactly-once output.
A rewritten table has no such log, so it commits one folder per batch for the same guarantee.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gameflow.operators.event_tables import ALL_TABLES, EventTable, StreamedTable
from gameflow.sources import batch_folders
from gameflow.sources.topic import Topic
from gameflow.streaming import runner
from gameflow.streaming.progress import ProgressLog


def start(
    spark: SparkSession,
    topic: Topic,
    table: StreamedTable,
    output: str,
    checkpoints: str,
    trigger: runner.Trigger = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start or resume the streaming query that writes one table under the ``output`` folder."""
    records_df = topic.read_stream(spark)
    path = f"{output}/{table.name}"
    if isinstance(table, EventTable) and table.rewritten_as(spark, output):
        table_df = table.as_stored(spark, output).select(records_df)
        writer = table_df.writeStream.foreachBatch(
            partial(_append_to_rewritten_table, path)
        )
    else:
        writer = table.select(records_df).writeStream.format("parquet")
        writer = writer.options(path=path, compression="snappy")
    return runner.start(writer, table.name, f"{checkpoints}/{table.name}", trigger)


@contextmanager
def running(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoints: str,
    tables: Sequence[StreamedTable] = ALL_TABLES,
    trigger: runner.Trigger = runner.DEFAULT_TRIGGER,
) -> Iterator[dict[str, StreamingQuery]]:
    """Start concurrent queries for ``tables``, yield them by table name, and stop them on exit."""
    queries: dict[str, StreamingQuery] = {}
    try:
        for table in tables:
            queries[table.name] = start(
                spark, topic, table, output, checkpoints, trigger
            )
        yield queries
    finally:
        for query in queries.values():
            query.stop()


def run(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoints: str,
    tables: Sequence[StreamedTable] = ALL_TABLES,
    trigger: runner.Trigger = runner.DEFAULT_TRIGGER,
    progress: ProgressLog | None = None,
) -> None:
    """Run the queries for ``tables`` concurrently until they terminate. Stop all if one fails."""
    with running(spark, topic, output, checkpoints, tables, trigger) as queries:
        active = list(queries.values())
        while active:
            try:
                active = [
                    query
                    for query in active
                    if not query.awaitTermination(1 / len(active))
                ]
            finally:
                if progress:
                    progress.poll(queries)


def _append_to_rewritten_table(path: str, rows: DataFrame, batch_id: int) -> None:
    if batch_id > batch_folders.next_batch_id(rows.sparkSession, path):
        raise ValueError(
            f"{path} lacks batches that the stream wrote elsewhere since its rewrite"
        )
    batch_folders.commit(rows, path, batch_id)

"""Playback of a captured table as a stream, to rebuild live tables or test restart recovery."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameflow.sources import batch_folders, files
from gameflow.sources.topic import stream_folder
from gameflow.streaming.runner import LiveJob

DEFAULT_NUM_BATCHES = 3
_MIN_FILE_ROWS = 10_000


def deliver_in_batches(
    df: DataFrame,
    order_by: Column,
    landing_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
    like: DataFrame | None = None,
) -> Iterator[int]:
    """Write ``df`` unchanged to the new folder ``landing_dir``, yielding after each batch.

    Batches are roughly equal in size and ordered by the numeric column ``order_by``. If ``df`` is
    expensive to compute twice, pass ``like``, a DataFrame with a similar row count and ``order_by``
    distribution, from which to estimate the batch boundaries.
    """
    quantiles = [(index + 1) / num_batches for index in range(num_batches)]
    ref_df = df if like is None else like
    bounds, num_rows = ref_df.agg(
        F.percentile_approx(order_by, quantiles, 100), F.count("*")
    ).first()
    return deliver_at_boundaries(
        df,
        [order_by > b for b in (bounds or [0] * num_batches)[:-1]],
        landing_dir,
        num_rows,
    )


def deliver_at_boundaries(
    df: DataFrame,
    boundaries: Sequence[Column],
    landing_dir: str,
    num_rows: int | None = None,
) -> Iterator[int]:
    """Write batches like ``deliver_in_batches``, split by the predicates in ``boundaries``.

    A row's batch index is the number of predicates that it satisfies. ``num_rows`` is the
    approximate row count. If it is omitted, the rows are counted.
    """
    spark = df.sparkSession
    num_batches = len(boundaries) + 1
    if files.list_folder(spark, landing_dir):
        raise FileExistsError(f"{landing_dir} is not empty")
    batch_index = sum((boundary.cast("int") for boundary in boundaries), F.lit(0))
    # A batch may be written by few tasks, but needs one file per core to be read in parallel.
    rows_per_file = math.ceil(
        (num_rows or df.count()) / num_batches / spark.sparkContext.defaultParallelism
    )
    writer = df.withColumn("part", batch_index).write.partitionBy("part")
    staging_dir = batch_folders.new_pending_path(landing_dir)
    writer.option("maxRecordsPerFile", max(rows_per_file, _MIN_FILE_ROWS)).parquet(
        staging_dir
    )
    partitions = files.list_folder(spark, staging_dir)
    for index in range(num_batches):
        if f"part={index}" in partitions:
            files.rename(
                spark,
                f"{staging_dir}/part={index}",
                f"{landing_dir}/installment-{index}",
            )
        yield index


def play(
    job: LiveJob,
    df: DataFrame,
    order_by: Column,
    folder: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
    like: DataFrame | None = None,
) -> None:
    """Stream ``df`` through ``job``, restarting the job from its checkpoint for each batch."""
    landing_dir = f"{folder}/inbox"
    for _ in deliver_in_batches(df, order_by, landing_dir, num_batches, like):
        source_df = stream_folder(df.sparkSession, landing_dir, df.schema.toDDL())
        job.catch_up(source_df, f"{folder}/checkpoint")

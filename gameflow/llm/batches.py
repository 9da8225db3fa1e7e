"""Helpers for running NumPy code over Spark's Arrow batches in bounded memory."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the text, and fastest if they fit in CPU cache.
_MAX_SLICE_SIZE = 1 << 20
_MAX_SLICE_ROWS = 1 << 12
# Sending a batch to a Python worker keeps several copies of it in off-heap memory.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition of ``df``."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(_release_memory_per_batch(batches)), schema
    )


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func(batch, bounds)`` to batches of complete groups, delimited by ``bounds``.

    Unlike ``applyInArrow``, this passes thousands of small groups per call. ``key_cols`` must be
    non-null integer columns, and the caller must ensure that each group fits in a task's memory.
    """
    sorted_df = df.repartition(*key_cols).sortWithinPartitions(*key_cols, *sort_cols)

    def process_partition(batches: Batches) -> Batches:
        for batch in _align_batches_to_groups(batches, key_cols):
            yield func(batch, _find_group_bounds(batch, key_cols))

    return map_batches(sorted_df, process_partition, schema)


def map_column(
    func: Callable[..., pa.Array], data_type: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to each batch of ``inputs``, returning one value per row."""
    _prepare_workers(SparkSession.active())

    def run(*arrays: pa.Array) -> pa.Array:
        values = func(*arrays)
        pa.default_memory_pool().release_unused()
        return values

    # The optimizer would inline a deterministic UDF into a downstream filter and evaluate it twice.
    return F.arrow_udf(run, data_type).asNondeterministic()(*inputs)


def map_column_chunked(
    func: Callable[[pa.Array], Iterable[pa.Array]], data_type: str, values: Column
) -> Column:
    """Like ``map_column``, but ``func`` yields each batch's output in chunks, for large results."""
    _prepare_workers(SparkSession.active())

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in _release_memory_per_batch(arrays):
            yield from func(array)

    return F.arrow_udf(run, data_type).asNondeterministic()(values)


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = _MAX_SLICE_SIZE, max_rows: int = _MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices. A text over ``max_bytes`` gets its own slice."""
    return slice_by_size(pc.binary_length(texts), max_bytes, max_rows)


def slice_by_size(
    sizes: pa.Array, max_size: int = _MAX_SLICE_SIZE, max_rows: int = _MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Like ``slice_by_bytes``, but for arbitrary rows with the given ``sizes``."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _find_group_bounds(batch: pa.RecordBatch, key_cols: Sequence[str]) -> np.ndarray:
    is_boundary = np.zeros(len(batch) + 1, bool)
    is_boundary[[0, -1]] = True
    for name in key_cols:
        values = batch[name].to_numpy()
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Batches:
    pending_group = None
    for batch in filter(len, batches):
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        last_start = _find_group_bounds(batch, key_cols)[-2]
        if last_start:
            yield batch.slice(0, last_start)
        pending_group = batch.slice(last_start)
    if pending_group is not None:
        yield pending_group


def _release_memory_per_batch[T](batches: Iterable[T]) -> Iterator[T]:
    """Release unused Arrow memory after each batch, so reused workers don't stay at peak usage."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def _prepare_workers(spark: SparkSession) -> None:
    """Add this library to the ``PYTHONPATH`` of local workers. On a cluster, use ``--py-files``.

    Unless overridden in ``spark.executorEnv``, Arrow uses the system allocator, like NumPy and the
    tokenizers, so they can reuse each other's freed memory. Arrow batches are also capped at 8 MB
    for the rest of the session, unless a limit is already configured.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        entry for entry in environment.get("PYTHONPATH", "").split(os.pathsep) if entry
    ]
    project_root = str(Path(__file__).resolve().parents[2])
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, project_root]))

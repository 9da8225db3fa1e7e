"""Test the Arrow allocator and batch size limits that the batch helpers apply to workers."""

import pyarrow as pa
import pytest

from gameflow.llm.batches import map_batches, map_column
from tests.support import settings, collect_tuples


def test_workers_use_system_allocator_for_arrow(spark):
    def get_allocator_names(values):
        return pa.array([pa.default_memory_pool().backend_name] * len(values))

    def process_batches(batches):
        return (
            pa.record_batch([get_allocator_names(batch)], names=["name"])
            for batch in batches
        )

    assert collect_tuples(
        map_batches(spark.range(1), process_batches, "name string")
    ) == [("system",)]
    assert collect_tuples(
        spark.range(1).select(map_column(get_allocator_names, "string", "id"))
    ) == [("system",)]


@pytest.mark.parametrize(("own_limit", "megabytes"), [(None, 8), (12 << 20, 12)])
def test_batches_of_long_texts_are_limited_by_byte_size(spark, own_limit, megabytes):
    def get_batch_sizes_mb(values):
        return pa.array([values.nbytes >> 20] * len(values))

    def process_batches(batches):
        return (
            pa.record_batch([get_batch_sizes_mb(batch)], names=["size"])
            for batch in batches
        )

    texts_df = spark.range(400, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": own_limit or 1}
    ):
        if own_limit is None:
            spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        map_batches_sizes = collect_tuples(
            map_batches(texts_df, process_batches, "size bigint")
        )
        map_column_sizes = collect_tuples(
            texts_df.select(map_column(get_batch_sizes_mb, "bigint", "text"))
        )

    assert len(map_batches_sizes) == len(map_column_sizes) == 400
    assert max(map_batches_sizes) == max(map_column_sizes) == (megabytes,)

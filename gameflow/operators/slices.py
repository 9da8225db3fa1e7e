"""Slice sizing for splitting hot keys in skewed windows and joins."""

from pyspark.sql import SparkSession

from gameflow.session import shuffle_partitions

# Keys with fewer rows than this are not worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.gameflow.minSliceRows"
_MIN_SLICE_ROWS = 10_000
# Slices are assigned to partitions at random, so many are needed to balance the partitions.
_SLICES_PER_PARTITION = 16
# Caps the amount of per-slice metadata, regardless of input size.
_MAX_SLICES = 32_768

# Sampling this many rows per slice is enough to estimate a key's row count.
SAMPLES_PER_SLICE = 16


def rows_per_slice(spark: SparkSession, row_count: float = 0) -> int:
    """Return the slice size for a table of ``row_count`` rows, or the minimum size if omitted."""
    num_slices = min(shuffle_partitions(spark) * _SLICES_PER_PARTITION, _MAX_SLICES)
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    return max(int(row_count // num_slices), min_rows)

"""Sessionize each key's rows into runs separated by long gaps (gaps and islands).

Rows in a time bucket no longer than the maximum gap always belong to the same run. They are
pre-aggregated to one span per bucket before any shuffle, so the number of spans sorted per key is
bounded by the time range, regardless of how many rows the key has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_run_numbers(
    spans: DataFrame,
    output_col: str,
    key: str,
    start: Column,
    end: Column,
    max_gap: int,
) -> DataFrame:
    """Add ``output_col``, which numbers each key's runs starting from 1. Spans may overlap."""
    window = Window.partitionBy(key).orderBy("_start", "_end")
    prev_max_end = F.max("_end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumns({"_start": start, "_end": end})
        .withColumn(
            "_opens", F.when(F.col("_start") - prev_max_end <= max_gap, 0).otherwise(1)
        )
        .select(*spans.columns, F.sum("_opens").over(window).alias(output_col))
    )

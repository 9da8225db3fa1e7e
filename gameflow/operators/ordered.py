"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by player would send all of a load-test account's rows to a single task.
``aggregate_preceding_rows`` instead range-partitions hot keys into slices of roughly equal size,
using sampled boundaries. It reduces each slice to one summary row, computes a prefix aggregate over
those summaries, and runs the window per slice with that prefix as its first row. Sampling only
affects the boundaries: the result is exact wherever they fall.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gameflow.operators.slices import SAMPLES_PER_SLICE, rows_per_slice
from gameflow.sources.scratch import stage


@dataclass(frozen=True)
class WindowAggregate:
    """An associative aggregate over consecutive rows that ignores nulls.

    ``of_group(value, sort_key)`` aggregates an unordered group, and ``of_frame(value, window)``
    aggregates a window frame. Both return the same type as their input value.
    """

    value: Column | str
    of_group: Callable[[Column, Column], Column]
    of_frame: Callable[[Column, WindowSpec], Column]


def latest(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the last non-null value."""
    return WindowAggregate(
        value,
        lambda col, sort_key: F.max_by(col, F.when(col.isNotNull(), sort_key)),
        lambda col, window: F.last(col, ignorenulls=True).over(window),
    )


def total(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the sum of the values, or 0 if there are none."""
    return WindowAggregate(
        value,
        lambda col, sort_key: F.sum(col),
        lambda col, window: F.coalesce(F.sum(col).over(window), F.lit(0)),
    )


def greatest(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the maximum value."""
    return WindowAggregate(
        value,
        lambda col, sort_key: F.max(col),
        lambda col, window: F.max(col).over(window),
    )


def aggregate_preceding_rows(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
    is_stored: bool = False,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same ``key``.

    ``key`` and the first of ``order_cols`` must not be null. Ties are never split across slices,
    so ``order_cols`` should uniquely identify a row. The input is read several times, so it is
    staged first unless ``is_stored`` indicates that it is read directly from a table.
    """
    if not is_stored:
        df = stage(df)
    aggs_by_input_col = {f"_{name}": agg for name, agg in aggregates.items()}
    input_df = df.withColumns(
        {name: _to_column(agg.value) for name, agg in aggs_by_input_col.items()}
    )
    partition_cols = [key]
    if boundaries := _choose_slice_boundaries(df, key, order_cols):
        input_df = boundaries.number_slices(input_df)
        prefix_rows = _aggregate_preceding_slices(
            input_df.filter(boundaries.is_big), key, order_cols, aggs_by_input_col
        )
        # Prefix rows have null order columns, so they sort first within their slice.
        input_df = input_df.unionByName(prefix_rows, allowMissingColumns=True)
        partition_cols.append("_slice")
    window = _preceding_rows_window(partition_cols, order_cols)
    agg_cols = [
        agg.of_frame(F.col(f"_{name}"), window).alias(name)
        for name, agg in aggregates.items()
    ]
    return input_df.select(*df.columns, *agg_cols).filter(F.isnotnull(order_cols[0]))


@dataclass(frozen=True)
class _SliceBoundaries:
    """A sorted constant array of ``count`` boundary ``points`` for keys matching ``is_big``."""

    points: Column
    count: int
    is_big: Column
    point_of_row: Column

    def number_slices(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before a hot key's row (binary search)."""
        slice_index = F.col("_slice")
        df = df.withColumn("_slice", F.when(self.is_big, 0))
        for bit in reversed(range(self.count.bit_length())):
            probe_index = slice_index + (1 << bit)
            reaches_boundary = (
                F.try_element_at(self.points, probe_index) <= self.point_of_row
            )
            df = df.withColumn(
                "_slice", F.when(reaches_boundary, probe_index).otherwise(slice_index)
            )
        return df


def _aggregate_preceding_slices(
    sliced_df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Return one row per slice, aggregating all preceding slices of the same key."""
    sort_key = F.struct(*order_cols)
    summaries = sliced_df.groupBy(key, "_slice").agg(
        *[
            agg.of_group(F.col(name), sort_key).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    window = _preceding_rows_window([key], ["_slice"])
    return summaries.withColumns(
        {name: agg.of_frame(F.col(name), window) for name, agg in aggregates.items()}
    )


def _choose_slice_boundaries(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> _SliceBoundaries | None:
    """Return boundaries for the keys that exceed one slice, or None if there are no such keys.

    The sample has a fixed number of rows per slice, so the bound on slice count bounds its size.
    """
    row_count = df.count()
    slice_size = rows_per_slice(df.sparkSession, row_count)
    if row_count <= slice_size:
        return None
    step = min(SAMPLES_PER_SLICE, slice_size)
    sort_key = F.struct(key, *order_cols)
    sample = df.select(sort_key.alias("point")).sample(step / slice_size, seed=0)
    is_boundary = (
        f"place % {step} = 0 AND p.`{key}` = get(points, place - {step}).`{key}`"
    )
    boundaries = sample.agg(
        F.sort_array(F.collect_list("point")).alias("points")
    ).selectExpr(f"filter(points, (p, place) -> {is_boundary}) AS cuts")
    # Serialize the boundaries as one JSON literal, which the optimizer constant-folds to an array.
    json_options = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    boundary_keys, boundaries_json = boundaries.select(
        F.col("cuts")[key], F.to_json("cuts", json_options)
    ).first()
    if not boundary_keys:
        return None
    points = F.from_json(
        F.lit(boundaries_json), boundaries.schema["cuts"].dataType, json_options
    )
    return _SliceBoundaries(
        points,
        len(boundary_keys),
        F.col(key).isin(sorted(set(boundary_keys))),
        sort_key,
    )


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value

"""Joins that handle data skew.

Input tables are never forced into a broadcast: Spark broadcasts a side if it is small enough. If
neither is, hot keys are detected by sampling and salted. Their rows are distributed across several
tasks, and the matching rows from the other side are replicated to each. If there are too many hot
keys to list, the less skewed ones are left to Spark's adaptive (AQE) skew join handling.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gameflow.functions.text import map_lookup
from gameflow.operators.ordered import latest, aggregate_preceding_rows
from gameflow.operators.slices import SAMPLES_PER_SLICE, rows_per_slice
from gameflow.session import fits_broadcast
from gameflow.sources.scratch import stage

# Maps each hot key's hash to its number of salt buckets.
Salts = Mapping[int, int]

_MAX_SALTED_KEYS = 256
_MAX_INLINED_VALUES = 256
_MAX_VERSIONS_TO_SCAN = 32
# Maximum number of rows (two integers each) in a Bloom filter bitmap, regardless of key count.
_SIEVE_WORDS = 1 << 20


def salted_join(
    df: DataFrame,
    table: DataFrame,
    *key: str,
    how: str = "left",
    salts: Salts | None = None,
) -> DataFrame:
    """Join ``df`` to a ``table`` with few rows per key, salting any hot keys in ``df``.

    ``how`` must be an inner join or any kind of left join. If ``df`` is expensive to recompute,
    pass ``salts`` computed from a materialized table with the same keys.
    """
    left, right = _with_shard_key(df, table, key, salts)
    return left.join(right, ["_shard", *key], how).drop("_shard")


def split_skewed_join(df: DataFrame, table: DataFrame, *key: str) -> list[DataFrame]:
    """Left join a materialized ``df`` in parts: non-skewed keys first, then any hot keys.

    Hot keys use ``salted_join``. The first part is a plain join, so an aggregation by ``key``
    before or after it needs no extra shuffle.
    """
    if not (salts := choose_salts(df, table, *key)):
        return [df.join(table, list(key), "left")]
    is_hot_key = F.xxhash64(*key).isin(list(salts))
    non_skewed = df.filter(~is_hot_key).join(table, list(key), "left")
    return [
        non_skewed,
        salted_join(df.filter(is_hot_key), table.filter(is_hot_key), *key, salts=salts),
    ]


def choose_salts(df: DataFrame, table: DataFrame, *key: str) -> Salts:
    """Choose salt counts for ``salted_join``. They affect load balancing only, not the result."""
    if fits_broadcast(table) or fits_broadcast(df):
        return {}
    fraction = min(1.0, SAMPLES_PER_SLICE / rows_per_slice(df.sparkSession))
    hashes = df.sample(fraction, seed=0).select(F.xxhash64(*key).alias("hash"))
    key_counts = hashes.rollup("hash").count().orderBy(F.desc("count"), "hash")
    key_sizes = {
        key_hash: count / fraction
        for key_hash, count in key_counts.take(_MAX_SALTED_KEYS + 1)
    }
    slice_size = rows_per_slice(df.sparkSession, key_sizes.pop(None, 0))
    return {
        key_hash: math.ceil(n / slice_size)
        for key_hash, n in key_sizes.items()
        if n > slice_size
    }


def split_by_candidate_keys(
    df: DataFrame, lookup_keys: DataFrame, *key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``lookup_keys`` and rows whose key is not.

    The split does not shuffle ``df``, and only the first part needs shuffling for a later join. It
    uses a fixed-size broadcast bitmap as a Bloom filter. False positives increase beyond about ten
    million keys, but there are no false negatives. Key types must match on both sides.
    """
    word_index, mask = _get_bitmap_position(key)
    bitmap = F.broadcast(
        lookup_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    is_set = (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def join_flag(df: DataFrame, flags: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Inner join a wide ``df`` to ``flags``, which has one true or false ``flag_col`` per key.

    Only the keys are joined, and the flags are broadcast as two bitmaps like the one in
    ``split_by_candidate_keys``. A row is shuffled for an exact join only if keys with different
    flags collide on its bit. Both sides should be materialized, and their key types must match.
    """
    word_index, mask = _get_bitmap_position([key])
    candidate_keys, _ = split_by_candidate_keys(df.select(key), flags, key)
    # A key with no flag sets its bit in both bitmaps, like a collision between conflicting keys.
    bitmap_aggs = [
        F.bit_or(F.when(F.col(flag_col) != value, 0).otherwise(mask)).alias(name)
        for name, value in (("_true", True), ("_false", False))
    ]
    bitmaps = stage(
        salted_join(candidate_keys, flags, key)
        .groupBy(word_index.alias("_word"))
        .agg(*bitmap_aggs)
    )
    joined = df.join(F.broadcast(bitmaps), word_index == F.col("_word"))
    may_be_true, may_be_false = [
        mask.bitwiseAND(F.col(name)) != 0 for name in ("_true", "_false")
    ]
    resolved = joined.filter(may_be_true != may_be_false).select(
        *df.columns, may_be_true.alias(flag_col)
    )
    ambiguous = joined.filter(may_be_true & may_be_false).select(*df.columns)
    return resolved.unionByName(salted_join(ambiguous, flags, key, how="inner"))


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add the value columns of the latest preceding version of each row's key, or nulls if none.

    Both sides must have ``key`` and ``order_cols``, and no version may tie with a row. If every key
    has few versions, a range join compares each row with all versions of its key. Otherwise that
    would take quadratic time, so both sides are unioned and sorted for a window instead.
    """
    value_cols = [name for name in versions.columns if name not in (key, *order_cols)]
    version = F.struct(*value_cols).alias("_version")
    versions = versions.filter(F.isnotnull(key)).select(key, *order_cols, version)
    if (
        versions.groupBy(key)
        .count()
        .filter(f"count > {_MAX_VERSIONS_TO_SCAN}")
        .isEmpty()
    ):
        joined = _join_as_of_by_range(df, versions, key, order_cols)
    else:
        joined = _join_as_of_by_window(df, versions, key, order_cols)
    return joined.select(*df.columns, "_current.*")


def with_membership_flag(
    df: DataFrame, flag_col: str, column: str, members: DataFrame
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``column`` is in the single-column ``members``.

    A short list of values is inlined into the query plan to avoid a join.
    """
    member_values = [value for (value,) in members.take(_MAX_INLINED_VALUES + 1)]
    if len(member_values) <= _MAX_INLINED_VALUES:
        flagged = df.withColumn(flag_col, F.col(column).isin(member_values))
    else:
        flags = members.toDF(column).distinct().withColumn(flag_col, F.lit(True))
        flagged = salted_join(df, flags, column)
    return flagged.withColumn(flag_col, F.coalesce(flag_col, F.lit(False)))


def with_share(counts: DataFrame, column: str, *group_cols: str) -> DataFrame:
    """Add ``share``: ``column`` divided by its total within each ``group_cols`` group."""
    counts = stage(counts)
    totals = counts.groupBy(*group_cols).agg(F.sum(column).alias("_total"))
    if not group_cols:
        return counts.withColumn("share", F.try_divide(column, totals.scalar()))
    joined = salted_join(counts, totals, *group_cols)
    return joined.select(*counts.columns, F.try_divide(column, "_total").alias("share"))


def _get_bitmap_position(key: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index in the bitmap and its bit mask within that word."""
    bit_index = F.pmod(F.xxhash64(*key), F.lit(_SIEVE_WORDS * 64))
    return F.shiftright(bit_index, 6), F.call_function(
        "shiftleft", F.expr("1L"), bit_index % 64
    )


def _with_shard_key(
    df: DataFrame, table: DataFrame, key: Sequence[str], salts: Salts | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add ``_shard``, a hash of the key and any salt, to both sides as an extra join key.

    Even without salting, this gives the join its own exchanges. Spark does not split skewed
    partitions in a join that shares its partitioning with an upstream or downstream aggregation.
    """
    salts = choose_salts(df, table, *key) if salts is None else salts
    key_hash = F.xxhash64(*key)
    if not salts:
        return df.withColumn("_shard", key_hash), table.withColumn("_shard", key_hash)
    salt_count = map_lookup(key_hash, salts)
    # Hashing the partition ID spreads duplicate rows across salts. Unlike a random number or a
    # row's index within the partition, it is deterministic across task retries.
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    row_hash = F.hash(*hashable_cols, F.spark_partition_id())
    row_salt = F.when(salt_count.isNotNull(), F.pmod(row_hash, salt_count)).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce(salt_count - 1, F.lit(0))))
    replicated = table.withColumn("_shard", all_salts)
    return (
        df.withColumn("_shard", F.xxhash64(*key, row_salt)),
        replicated.withColumn("_shard", F.xxhash64(*key, "_shard")),
    )


def _join_as_of_by_range(
    df: DataFrame, versions: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    sort_key = F.struct(*order_cols)
    periods = versions.select(
        key,
        sort_key.alias("_from"),
        F.lead(sort_key)
        .over(Window.partitionBy(key).orderBy(*order_cols))
        .alias("_until"),
        F.col("_version").alias("_current"),
    )
    df, periods = _with_shard_key(df, periods, [key])
    periods = periods.withColumnsRenamed({key: "_key", "_shard": "_key_shard"})
    same_key = F.expr(f"_shard = _key_shard AND `{key}` = _key")
    in_period = (sort_key > F.col("_from")) & (
        F.isnull("_until") | (sort_key < F.col("_until"))
    )
    return df.join(periods, same_key & in_period, "left")


def _join_as_of_by_window(
    df: DataFrame, versions: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    combined = df.unionByName(versions, allowMissingColumns=True)
    # The row ID is a tiebreaker that lets a slice boundary fall between duplicate rows.
    combined = stage(combined.withColumn("_row", F.monotonically_increasing_id()))
    aggregates = {"_current": latest("_version")}
    matched = aggregate_preceding_rows(
        combined.filter(F.isnotnull(key)),
        key,
        [*order_cols, "_row"],
        aggregates,
        is_stored=True,
    )
    null_key_rows = combined.filter(F.isnull(key))
    return matched.filter("_version IS NULL").unionByName(
        null_key_rows, allowMissingColumns=True
    )

"""Generalized suffix array construction and repeat detection over integer sequences.

The input has one row per sequence: ``sequence`` is a unique flat struct that also defines their
order, and ``symbols`` is a non-empty array. Suffixes do not cross sequence boundaries.

Suffixes are ranked by prefix doubling (Manber and Myers, 1993), with two optimizations from
Dementiev et al., "Better External Memory Suffix Array Construction" (2008): each pass quadruples
the prefix length, and discards suffixes whose rank is final. The number of passes is therefore
logarithmic in the length of the longest repeat, and later passes are small. Each pass is
materialized, and no rank becomes a hot key.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameflow.llm.batches import map_groups
from gameflow.operators.joins import salted_join
from gameflow.operators.ordered import aggregate_preceding_rows, total
from gameflow.sources.scratch import stage

# Two doublings per pass: each prefix is ranked by this many consecutive shorter prefix ranks.
_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class SuffixArray:
    """A distributed suffix array with longest common prefix (LCP) lengths.

    ``suffixes`` holds the ``sequence``, ``offset``, ``length`` and ``rank`` of each suffix. The
    rank is the number of smaller suffixes, so equal suffixes share a rank. ``entries`` holds the
    earliest suffix of each rank and its ``lcp`` with the previous entry.
    """

    suffixes: DataFrame
    entries: DataFrame
    size: int


def build(sequences: DataFrame) -> SuffixArray:
    """Rank all suffixes of ``sequences`` and compute the LCP of adjacent entries."""
    unsorted = sequences.selectExpr(
        "sequence", "size(symbols) AS size", "posexplode(symbols) AS (offset, name)"
    ).selectExpr(
        "sequence",
        "offset",
        "size - offset AS length",
        "0L AS rank",
        "name",
        "true AS is_open",
    )
    prefix_len = 1
    levels = {1: _materialize_level(unsorted, 1)}
    while not levels[prefix_len].filter("is_open").isEmpty():
        refined = _refine_ranks(levels[prefix_len], prefix_len * _GROWTH_FACTOR)
        prefix_len *= _GROWTH_FACTOR
        levels[prefix_len] = _materialize_level(refined, prefix_len)

    finalized = [level.filter("NOT is_needed") for level in levels.values()]
    suffixes = reduce(DataFrame.union, finalized).select(
        "sequence", "offset", "length", "rank"
    )
    size = levels[1].count()
    del levels[prefix_len]
    return SuffixArray(
        suffixes, stage(_with_lcp(_pair_adjacent_suffixes(suffixes), levels)), size
    )


def find_longest_previous_matches(
    suffix_array: SuffixArray, block_size: int = 1024
) -> DataFrame:
    """Return the ``length`` of the longest previous match at each ``sequence`` and ``offset``.

    Suffixes with a common prefix form an interval of the array. The match is the prefix of the
    innermost such interval that contains an earlier suffix, found by scanning from each entry to
    the nearest earlier-occurring entry on each side (Crochemore and Ilie, 2008). Tasks scan blocks
    of ``block_size`` ranks. The few entries whose scan crosses a block boundary are carried over to
    another pass with larger blocks.
    """
    pending = suffix_array.entries.selectExpr(
        "sequence", "offset", "rank", "lcp", "0L AS matched"
    )
    schema = f"{pending.schema.toNullable().toDDL()}, goes_on boolean"
    resolved, span = [], 1
    while span < suffix_array.size:
        span *= block_size
        blocks = pending.selectExpr("*", f"rank DIV {span} AS block")
        scanned = stage(map_groups(blocks, ["block"], _scan_blocks, schema, ["rank"]))
        resolved.append(scanned.filter("NOT goes_on").drop("goes_on"))
        pending = scanned.filter("goes_on").drop("goes_on")
    first_occurrences = reduce(DataFrame.union, [*resolved, pending]).select(
        "sequence", "offset", "matched"
    )
    # A suffix that is not the earliest of its rank is a duplicate, so its full length matches.
    matches = suffix_array.suffixes.join(
        first_occurrences, ["sequence", "offset"], "left"
    )
    return matches.selectExpr(
        "sequence", "offset", "coalesce(matched, length) AS length"
    )


def _materialize_level(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Materialize each suffix with ``names``, the ranks of its leading ``prefix_len``-symbol spans."""
    sequence_window = Window.partitionBy("sequence")
    next_names = [
        F.lead("name", prefix_len * n).over(sequence_window.orderBy("offset"))
        for n in range(1, _GROWTH_FACTOR)
    ]
    return stage(
        suffixes.select(
            *("sequence", "offset", "length", "rank", "is_open"),
            F.array_compact(F.array("name", *next_names)).alias("names"),
            F.bool_or("is_open").over(sequence_window).alias("is_needed"),
        )
    )


def _refine_ranks(level: DataFrame, prefix_len: int) -> DataFrame:
    """Break ties between unresolved suffixes by ``names``, which cover ``prefix_len`` symbols."""
    tied = level.filter("is_open").drop("is_open")
    groups = tied.groupBy("rank", "names").agg(
        F.expr("count(*) AS size"),
        F.expr(f"count(*) > 1 AND max(length) > {prefix_len} AS is_open"),
    )
    groups = aggregate_preceding_rows(
        groups, "rank", ["names"], {"smaller": total("size")}
    )
    refined = salted_join(tied, groups, "rank", "names", how="inner")
    columns = ("sequence", "offset", "length", "rank", "rank AS name", "is_open")
    return (
        refined.withColumn("rank", F.expr("rank + smaller"))
        .selectExpr(*columns)
        .union(level.filter("is_needed AND NOT is_open").selectExpr(*columns))
    )


def _pair_adjacent_suffixes(suffixes: DataFrame) -> DataFrame:
    """Pair each rank's earliest suffix (``own``) with that of the previous rank (``other``)."""
    earliest = F.min(F.struct("sequence", "offset", "length")).alias("own")
    entries = stage(suffixes.groupBy("rank").agg(earliest, F.count("*").alias("size")))
    predecessors = entries.selectExpr("rank + size AS rank", "own AS other")
    return stage(entries.drop("size").join(predecessors, "rank", "left"))


def _with_lcp(adjacent_pairs: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Compute each pair's LCP by matching ``names`` at every level, longest prefix length first."""
    pairs = adjacent_pairs.selectExpr("rank", "own", "other", "0L AS lcp")
    min_length = F.expr("least(own.length, coalesce(other.length, 0))")
    match_flags = "zip_with(own_names, other_names, (one, another) -> one <=> another)"
    num_leading_matches = (
        f"array_position(array_append({match_flags}, false), false) - 1"
    )
    compared, upper_bound = pairs.limit(0), math.inf
    for prefix_len, level in reversed(levels.items()):
        compared = compared.union(
            pairs.filter((min_length >= prefix_len) & (min_length < upper_bound))
        )
        for side in ("own", "other"):
            names = level.selectExpr("sequence", "offset", f"names AS {side}_names")
            join_condition = F.expr(
                f"sequence = {side}.sequence AND offset = {side}.offset + lcp"
            )
            compared = compared.join(names, join_condition, "left").drop(
                "sequence", "offset"
            )
        compared = compared.selectExpr(
            "rank",
            "own",
            "other",
            f"lcp + {prefix_len} * coalesce({num_leading_matches}, 0) AS lcp",
        )
        upper_bound = prefix_len
    all_pairs = compared.union(pairs.filter(min_length < upper_bound))
    return all_pairs.select("own.sequence", "own.offset", "rank", "lcp")


def _scan_blocks(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
    """Scan each block in both directions and update ``matched``.

    Unresolved entries are flagged ``goes_on``, and their ``lcp`` is recomputed relative to the
    previous unresolved entry.
    """
    positions = pa.Table.from_struct_array(batch["sequence"]).append_column(
        "offset", batch["offset"]
    )
    sort_keys = [(name, "ascending") for name in positions.column_names]
    position_ranks = np.argsort(
        pc.sort_indices(positions, sort_keys, null_placement="at_start")
    ).tolist()
    lcps = batch["lcp"].to_pylist()
    matched = batch["matched"].to_pylist()
    is_pending = []
    for start, stop in pairwise(bounds.tolist()):
        block = position_ranks[start:stop]
        next_lcps = [*lcps[start + 1 : stop], math.inf]
        left_scan = _scan_lcps(block, lcps[start:stop])
        right_scan = reversed(list(_scan_lcps(block[::-1], next_lcps[::-1])))
        min_lcp = math.inf
        for row, *scans in zip(range(start, stop), left_scan, right_scan):
            matched[row] = max([matched[row], *(lcp for lcp, found in scans if found)])
            is_pending.append(any(lcp and not found for lcp, found in scans))
            lcps[row] = min(min_lcp, lcps[row])
            min_lcp = math.inf if is_pending[-1] else lcps[row]
    passthrough_cols = ["sequence", "offset", "rank"]
    columns = [*batch.select(passthrough_cols).columns, lcps, matched, is_pending]
    return pa.record_batch(
        columns, names=[*passthrough_cols, "lcp", "matched", "goes_on"]
    )


def _scan_lcps(
    positions: Sequence[int], lcps: Sequence[float]
) -> Iterator[tuple[float, bool]]:
    """Yield each entry's LCP with the nearest preceding entry that has an earlier position.

    Each LCP is paired with a flag indicating whether such an entry was found.
    """
    stack: list[tuple[int, float]] = []
    for position, lcp in zip(positions, lcps):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        yield lcp, bool(stack)
        stack.append((position, lcp))

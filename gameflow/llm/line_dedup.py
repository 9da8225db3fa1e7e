"""Corpus-wide line deduplication that keeps the first occurrence of each run of lines.

Each document is encoded as a sequence of line ids. Unique lines cannot be part of a repeated run,
so sequences are split at those lines and then deduplicated. A suffix array over the result gives
the longest repeated run starting at each line. Only texts that need editing are shuffled.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gameflow.llm import suffix_array
from gameflow.llm.batches import map_column
from gameflow.llm.documents import doc_key, select_id_and_text, unpack
from gameflow.operators.joins import salted_join, split_by_candidate_keys
from gameflow.sources.scratch import stage

_SPANS_DDL = "array<struct<first_line: bigint, n_lines: bigint>>"
_SPAN_TYPE = pa.list_(pa.struct([("first_line", pa.int64()), ("n_lines", pa.int64())]))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove previously seen runs of lines from ``text``, keeping every row.

    A run is one or more consecutive lines, split on ``\\n`` and compared exactly, with no minimum
    length. Blank lines are ignored when matching and removed only inside a removed run. Only the
    first occurrence of a line is kept, ordered by ``doc_id`` and then by position in the text.

    ``removed_spans`` lists the zero-based ``first_line`` and ``n_lines`` of each deletion, replacing
    any column of that name. Null or empty texts are unchanged, and full duplicates become empty.
    Null ids sort first. Rows with the same id and text are one document and get the same result;
    different texts with the same id are ordered by hash. Empty input produces empty output.
    """
    runs = stage(_find_repeated_runs(select_id_and_text(docs)))
    keyed_rows = docs.select(doc_key().alias("doc"), F.struct("*").alias("row"))
    candidates, non_candidates = split_by_candidate_keys(keyed_rows, runs, "doc")
    text = F.col("row.text").cast("string")
    schema = f"text string, removed_spans {_SPANS_DDL}"
    deduped_col = map_column(_remove_runs_batch, schema, text.cast("binary"), "runs")
    passthrough_col = F.struct(
        text.alias("text"), F.array().cast(_SPANS_DDL).alias("removed_spans")
    )
    deduped_rows = salted_join(candidates, runs, "doc").select(
        "row", deduped_col.alias("added")
    )
    return unpack(
        deduped_rows.union(non_candidates.select("row", passthrough_col.alias("added")))
    )


def _find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Return repeated ``runs`` per ``doc`` as (start, length) pairs, counting non-blank lines."""
    sequences = stage(_find_duplicate_line_sequences(docs))
    first_occurrences = stage(
        sequences.groupBy("symbols").agg(F.min("sequence").alias("sequence"))
    )
    duplicates = sequences.selectExpr(
        "sequence", "0 AS offset", "size(symbols) AS length"
    )
    duplicates = duplicates.join(first_occurrences, "sequence", "left_anti")
    matches = suffix_array.find_longest_previous_matches(
        suffix_array.build(first_occurrences)
    ).filter("length > 0")
    doc = F.col("sequence").dropFields("line").alias("doc")
    run = F.expr("array(sequence.line + offset, length)")
    return matches.union(duplicates).groupBy(doc).agg(F.collect_list(run).alias("runs"))


def _find_duplicate_line_sequences(docs: DataFrame) -> DataFrame:
    """Return each sequence of consecutive non-unique lines, with its line ids in ``symbols``."""
    non_blank_lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    lines = docs.select(doc_key().alias("doc"), non_blank_lines.alias("lines"))
    lines = stage(
        lines.select("doc", F.posexplode("lines").alias("line", "content")).selectExpr(
            "doc",
            "line",
            "xxhash64(content) AS hash",
            "xxhash64(1, content) AS second_hash",
        )
    )
    hash_cols = ("hash", "second_hash")
    duplicate_hashes = lines.groupBy(*hash_cols).count().filter("count > 1")
    line_ids = stage(
        duplicate_hashes.select(
            *hash_cols, F.monotonically_increasing_id().alias("symbol")
        )
    )
    candidates, _ = split_by_candidate_keys(lines, line_ids, "hash")
    duplicate_lines = (
        salted_join(candidates, line_ids, *hash_cols, how="inner")
        .drop(*hash_cols)
        .distinct()
    )
    run_id = F.col("line") - F.row_number().over(
        Window.partitionBy("doc").orderBy("line")
    )
    sequences = duplicate_lines.withColumn("gaps", run_id).groupBy("doc", "gaps")
    sequences = sequences.agg(
        F.min("line").alias("line"),
        F.sort_array(F.collect_list(F.struct("line", "symbol")))["symbol"].alias(
            "symbols"
        ),
    )
    sequence_key = F.struct("doc.*", "line").alias("sequence")
    return sequences.select(sequence_key, "symbols")


def _remove_runs_batch(texts: pa.Array, runs: pa.Array) -> pa.Array:
    results = [
        _remove_runs(text, doc_runs) if doc_runs else (text, [])
        for text, doc_runs in zip(texts.to_pylist(), runs.to_pylist())
    ]
    columns = [
        pa.array([text for text, _ in results], pa.binary()).view(pa.string()),
        pa.array([spans for _, spans in results], _SPAN_TYPE),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "removed_spans"])


def _remove_runs(
    text: bytes, runs: Sequence[Sequence[int]]
) -> tuple[bytes, list[tuple[int, int]]]:
    lines = text.split(b"\n")
    non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
    spans: list[list[int]] = []
    for run_start, length in sorted(runs):
        start, stop = (
            non_blank_indices[run_start],
            non_blank_indices[run_start + length - 1] + 1,
        )
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([start, stop])
    output_lines, position = [], 0
    for start, stop in spans:
        output_lines += lines[position:start]
        position = stop
    return b"\n".join(output_lines + lines[position:]), [
        (start, stop - start) for start, stop in spans
    ]

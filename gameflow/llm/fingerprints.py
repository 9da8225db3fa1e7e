"""Document fingerprints that can be subtracted to produce a paragraph-level diff.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a
text's paragraph digests. Each digest is inserted into one cell in each of three subtables. A cell
stores a count, a sum of digests and a sum of checksums. Subtracting the tables of two versions
cancels their common digests (Eppstein et al., "What's the Difference?", 2011). The result is
decoded by peeling: a pure cell holds a single digest, and removing that digest from its other cells
can make them pure too. A fixed-size fingerprint can therefore diff texts of any length, as long as
the number of changes is below about half the number of cells.

A paragraph is a non-blank line, and a text is treated as a set of paragraphs, ignoring order and
duplicates. Null text is treated as empty. All public functions return row-level column expressions,
so they are unaffected by other columns, duplicate rows or empty input.
"""

import base64
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gameflow.llm.batches import map_column, lengths_to_offsets, owners
from gameflow.llm.words import mix64

DIFF_SCHEMA = (
    "likeness double, removed array<bigint>, added array<bigint>, cells bigint"
)
CELLS_PER_SUBTABLE = 8

_NUM_SUBTABLES = 3
# IBLT arrays are indexed by [table, subtable, cell, field]. Sums wrap around at 2**64.
_FIELDS = _COUNT, _DIGEST, _CHECKSUM = range(3)
_STORED_CELL_DTYPE = np.dtype(
    [("count", "<u4"), ("digest", "<u8"), ("checksum", "<u4")]
)
_MAX_CELLS_PER_BATCH = 1 << 20


class _Diff(NamedTuple):
    likeness: float
    removed: np.ndarray
    added: np.ndarray
    cells: int


_DIFF_TYPE = pa.struct(
    zip(
        _Diff._fields,
        [pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()],
    )
)


def paragraph_digests(text: Column | str) -> Column:
    """Return the ``xxhash64`` of each distinct paragraph, for mapping a diff back to its text."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    paragraphs = F.filter(lines, lambda line: line.rlike(r"\S"))
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(
    text: Column | str, cells_per_subtable: int = CELLS_PER_SUBTABLE
) -> Column:
    """Return a text's IBLT as a Base64 string of ``64 * cells_per_subtable`` characters."""
    return map_column(
        partial(_encode_fingerprints, cells_per_subtable),
        "string",
        paragraph_digests(text),
    )


def subtract_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Compute the same diff as ``compare_versions`` using only two stored fingerprints.

    Returns null if either is null, their sizes differ, or they are too small to decode the changes.
    """
    return map_column(_subtract_encoded, DIFF_SCHEMA, old, new)


def compare_versions(
    old: Column | str, new: Column | str, cells_per_subtable: int = CELLS_PER_SUBTABLE
) -> Column:
    """Return a struct with the paragraph-level diff between the texts ``old`` and ``new``.

    ``removed`` and ``added`` are sorted ``paragraph_digests``. ``likeness`` is the Jaccard
    similarity of the paragraph sets, or 1 if both are empty. The fingerprints are rebuilt at double
    the size until decoding succeeds; ``cells`` is the final size.
    """
    compare = partial(_compare_digests, cells_per_subtable)
    return map_column(
        compare, DIFF_SCHEMA, paragraph_digests(old), paragraph_digests(new)
    )


def _encode_fingerprints(width: int, digests: pa.Array) -> pa.Array:
    tables = _build_iblts(digests, width)
    packed = np.empty(tables.shape[:-1], _STORED_CELL_DTYPE)
    for field, name in enumerate(_STORED_CELL_DTYPE.names):
        packed[name] = tables[..., field]
    return pa.array(
        [base64.b64encode(table.tobytes()) for table in packed], pa.string()
    )


def _subtract_encoded(old: pa.Array, new: pa.Array) -> pa.Array:
    def deserialize(encoded: list[str]) -> np.ndarray:
        cells = np.frombuffer(
            b"".join(map(base64.b64decode, encoded)), _STORED_CELL_DTYPE
        )
        fields = [cells[name].astype(np.uint64) for name in _STORED_CELL_DTYPE.names]
        return np.stack(fields, axis=-1).reshape(
            len(encoded), _NUM_SUBTABLES, -1, len(_FIELDS)
        )

    sides = old.to_pylist(), new.to_pylist()
    sizes = [len(a) if a and b and len(a) == len(b) else 0 for a, b in zip(*sides)]
    diffs = {}
    for size in set(sizes) - {0}:
        rows = [row for row, row_size in enumerate(sizes) if row_size == size]
        diffs.update(
            zip(
                rows,
                _subtract_iblts(
                    *[deserialize([side[row] for row in rows]) for side in sides]
                ),
            )
        )
    return pa.array([diffs.get(row) for row in range(len(old))], _DIFF_TYPE)


def _compare_digests(width: int, old: pa.Array, new: pa.Array) -> pa.Array:
    diffs: list[_Diff | None] = [None] * len(old)
    while pending := [row for row, diff in enumerate(diffs) if diff is None]:
        batch_size = max(1, _MAX_CELLS_PER_BATCH // (_NUM_SUBTABLES * width))
        for rows in (
            pending[i : i + batch_size] for i in range(0, len(pending), batch_size)
        ):
            tables = _build_iblts(old.take(rows), width), _build_iblts(
                new.take(rows), width
            )
            for row, diff in zip(rows, _subtract_iblts(*tables)):
                diffs[row] = diff
        width *= 2
    return pa.array(diffs, _DIFF_TYPE)


def _build_iblts(digests: pa.Array, width: int) -> np.ndarray:
    tables = np.zeros((len(digests), _NUM_SUBTABLES, width, len(_FIELDS)), np.uint64)
    keys = digests.flatten().to_numpy().view(np.uint64)
    table_idx = owners(lengths_to_offsets(digests.value_lengths().to_numpy()))
    _update_cells(tables, table_idx, keys, np.ones_like(keys))
    return tables


def _update_cells(
    tables: np.ndarray, table_idx: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> None:
    entries = np.stack(
        [counts, counts * keys, counts * _hash(keys, _NUM_SUBTABLES)], axis=-1
    )
    for subtable in range(_NUM_SUBTABLES):
        cell_idx = (_hash(keys, subtable) % np.uint64(tables.shape[2])).astype(np.int64)
        np.add.at(tables, (table_idx, subtable, cell_idx), entries)


def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
    return mix64(mix64(mix64(keys) + np.uint64(seed + 1)))


def _peel(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Peel all recoverable digests in place; return their table index, value and count (1, -1)."""
    peeled = []
    # Every pass over the subtables empties a cell, barring a checksum collision.
    for step in range(_NUM_SUBTABLES * _NUM_SUBTABLES * tables.shape[2]):
        cells = tables[:, step % _NUM_SUBTABLES]
        table_idx, cell_idx = np.nonzero(np.abs(cells[..., _COUNT].view(np.int64)) == 1)
        count, key, checksum = cells[table_idx, cell_idx].T
        key = key * count
        is_pure = (checksum * count).astype(np.uint32) == _hash(
            key, _NUM_SUBTABLES
        ).astype(np.uint32)
        table_idx = table_idx[is_pure]
        key = key[is_pure]
        count = count[is_pure]
        _update_cells(tables, table_idx, key, -count)
        peeled.append((table_idx, key.view(np.int64), count.view(np.int64)))
        if step >= _NUM_SUBTABLES and not any(
            len(keys) for _, keys, _ in peeled[-_NUM_SUBTABLES:]
        ):
            break
    return tuple(map(np.concatenate, zip(*peeled)))


def _subtract_iblts(old: np.ndarray, new: np.ndarray) -> list[_Diff | None]:
    residual = old - new
    table_idx, key, count = _peel(residual)
    residual[..., _CHECKSUM] = residual[..., _CHECKSUM].astype(np.uint32)
    group_idx = 2 * table_idx + (count < 0)
    sizes = np.bincount(group_idx, minlength=2 * len(residual))
    keys = np.split(key[np.lexsort((key, group_idx))], np.cumsum(sizes)[:-1])
    old_size = old[:, 0, :, _COUNT].sum(axis=1).astype(np.int64)
    union_size = old_size + sizes[1::2]
    jaccard = np.where(
        union_size, (old_size - sizes[::2]) / np.maximum(union_size, 1), 1.0
    )
    return [
        None if peel_failed else _Diff(*fields, _NUM_SUBTABLES * residual.shape[2])
        for peel_failed, *fields in zip(
            residual.any(axis=(1, 2, 3)), jaccard, keys[::2], keys[1::2]
        )
    ]

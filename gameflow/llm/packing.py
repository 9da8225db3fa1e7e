"""Sequence packing for tokenized documents using harmonic bin packing.

Based on Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (1985). A piece is in size class ``k``
if ``capacity / (k + 1) < length <= capacity / k``, and a sequence of class ``k`` holds exactly ``k``
pieces. No search for free space is needed, so each task packs its partition in one streaming pass,
with one open sequence per class and no shuffle.

Packing whole documents would waste about 20% of capacity. A document that needs too much padding is
therefore split into a piece that exactly fills the next smaller slot size and a short remainder.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from gameflow.llm.batches import Batches, map_batches, slice_by_bytes
from gameflow.llm.documents import select_id_and_text
from gameflow.llm.words import (
    TEXT_BYTES_PER_LOOKUP,
    TOKEN_ID,
    WHITE_SPACE,
    WordCache,
    encode_texts,
    encode_words,
    limit_tokenizer_threads,
    split_words,
)

SEQUENCE_SCHEMA = """
    sequence_id bigint, size_class int, n_tokens bigint, token_ids binary,
    pieces array<struct<
        doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint
    >>
"""

_TOKENS_PER_OUTPUT_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split after ``length`` tokens, copying the head so it does not keep its batch in memory."""
        doc_id, doc_tokens, start, ids = self
        return (
            Piece(doc_id, doc_tokens, start, ids[:length].copy()),
            Piece(doc_id, doc_tokens, start + length, ids[length:]),
        )


@dataclass(frozen=True)
class HarmonicPacking:
    """Packs documents into sequences of ``capacity`` tokens using ``classes`` size classes.

    The last class concatenates all shorter pieces. A document is split if its padding would exceed
    ``max_padding`` times its length. Set ``max_padding`` to 1 to disable these splits.
    """

    capacity: int = 2048
    classes: int = 16
    max_padding: float = 0.02

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or self.max_padding < 0:
            raise ValueError(
                "capacity and classes must be positive, and max_padding at least 0"
            )

    def cut(self, remainder: Piece) -> Iterator[tuple[int, Piece]]:
        """Split a document, yielding ``(size_class, piece)`` pairs in order."""
        while length := min(len(remainder.ids), self.capacity):
            num_slots = self.capacity // length
            padding = self.capacity // num_slots - length
            if (
                num_slots < self.classes
                and padding > self.max_padding * remainder.doc_tokens
            ):
                length = self.capacity // (num_slots + 1)
            piece, remainder = remainder.split(length)
            yield min(self.capacity // length, self.classes), piece

    def fill(self, documents: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield ``(size_class, pieces)`` for each sequence as soon as it is full."""
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        concat_packer = _ConcatPacker(self.capacity)
        for document in documents:
            for size_class, piece in self.cut(document):
                if size_class == self.classes:
                    yield from (
                        (size_class, sequence) for sequence in concat_packer.add(piece)
                    )
                    continue
                open_sequences[size_class].append(piece)
                if len(open_sequences[size_class]) == size_class:
                    yield size_class, open_sequences.pop(size_class)
        # Concatenate the leftover pieces so that at most one sequence remains incomplete.
        for pieces in open_sequences.values():
            for piece in pieces:
                yield from (
                    (self.classes, sequence) for sequence in concat_packer.add(piece)
                )
        if concat_packer.pieces:
            yield self.classes, concat_packer.pieces


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packing: HarmonicPacking = HarmonicPacking(),
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and return one row per packed sequence.

    ``tokenizer_path`` is a Hugging Face tokenizers JSON file that only the driver needs to read.
    The output follows ``SEQUENCE_SCHEMA``. ``token_ids`` holds unpadded little-endian 32-bit ids,
    and ``pieces`` maps each token span to its source document. Sequence ids are unique but not
    consecutive.

    Every token belongs to exactly one piece. Null or empty texts produce only ``end_id``, long
    texts span multiple sequences, duplicate rows are packed separately, and a null ``doc_id`` is
    preserved. Empty input produces empty output. Each partition is sorted by id and text before
    packing, so task retries produce the same sequences.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def pack_partition(batches: Batches) -> Batches:
        documents = _tokenize_batches(
            batches, _load_tokenizer(definition.value), end_id
        )
        sequences = enumerate(
            packing.fill(documents), TaskContext.get().partitionId() << 32
        )
        for chunk in batched(
            sequences, 1 + _TOKENS_PER_OUTPUT_BATCH // packing.capacity
        ):
            rows = [
                _build_sequence_row(sequence_id, *sequence)
                for sequence_id, sequence in chunk
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    sorted_docs = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return map_batches(sorted_docs, pack_partition, SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack`` into one row per piece, with its slice of ``token_ids``."""
    bytes_per_token = TOKEN_ID.itemsize
    piece_tokens = F.substring(
        "token_ids",
        F.col("offset") * bytes_per_token + 1,
        F.col("length") * bytes_per_token,
    )
    pieces = sequences.select(
        "sequence_id", "size_class", F.inline("pieces"), "token_ids"
    )
    return pieces.withColumn("token_ids", piece_tokens)


class _ConcatPacker:
    """Concatenates pieces into sequences, splitting any piece that would exceed the capacity."""

    def __init__(self, capacity: int) -> None:
        self.capacity = self.room = capacity
        self.pieces: list[Piece] = []

    def add(self, remainder: Piece) -> Iterator[list[Piece]]:
        while len(remainder.ids):
            piece, remainder = remainder.split(self.room)
            self.pieces.append(piece)
            self.room -= len(piece.ids)
            if not self.room:
                yield self.pieces
                self.pieces, self.room = [], self.capacity


class _TextEncoder:
    """Encodes with a per-word cache if the tokenizer drops whitespace, and per text otherwise."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        probe_words = ["One", "of", "the", "12,", "(it's)", "so."]
        per_word_ids = np.concatenate(encode_texts(tokenizer, probe_words))
        probe_texts = [
            (space * n).join(probe_words) for space in WHITE_SPACE for n in (1, 2)
        ]
        self._drops_space = all(
            np.array_equal(ids, per_word_ids)
            for ids in encode_texts(tokenizer, probe_texts)
        )
        self._cache = WordCache(partial(encode_words, tokenizer, " ~ "))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        if not self._drops_space:
            return encode_texts(self._tokenizer, texts.fill_null("").to_pylist())
        ids, offsets = self._cache.ids_of(split_words(texts))
        return [ids[start:stop] for start, stop in pairwise(offsets.tolist())]


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> _TextEncoder:
    limit_tokenizer_threads()
    return _TextEncoder(Tokenizer.from_str(definition))


def _tokenize_batches(
    batches: Batches, encoder: _TextEncoder, end_id: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], TOKEN_ID)
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], TEXT_BYTES_PER_LOOKUP):
            for doc_id, ids in zip(
                batch["doc_id"][chunk].to_pylist(), encoder(batch["text"][chunk])
            ):
                yield Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token]))


def _build_sequence_row(sequence_id: int, size_class: int, pieces: list[Piece]) -> dict:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "n_tokens": offset,
        "token_ids": b"".join(piece.ids for piece in pieces),
        "pieces": piece_metadata,
    }

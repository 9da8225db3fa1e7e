"""SentencePiece encoding and decoding, implemented with the tokenizers library.

The model file is read on the driver and broadcast, so executors do not need access to it. Each
Python worker rebuilds the model once. There is no shuffle and rows are processed independently:
duplicate rows get the same result, no other column is read, and empty input yields empty output.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gameflow.llm.batches import (
    map_column_chunked,
    lengths_to_offsets,
    slice_by_size,
    slice_by_bytes,
)
from gameflow.llm.documents import with_struct_fields
from gameflow.llm.piece_model import WORD_BOUNDARY_MARKER, Kind, PieceModel
from gameflow.llm.words import (
    TEXT_BYTES_PER_LOOKUP,
    UNSPLIT,
    WordCache,
    encode_words,
    limit_tokenizer_threads,
    split_before_spaces,
    split_words,
)


def encode(docs: DataFrame, model_file: str, verify: bool = True) -> DataFrame:
    """Tokenize the full ``text``, adding or overwriting the ``token_ids`` and ``parity`` columns.

    Null text yields null, and empty text yields an empty array. No control tokens are added, and
    literal control tokens in the input are treated as ordinary text. With ``verify``, each text is
    also encoded with the SentencePiece library and ``parity`` indicates whether the results match;
    the returned ids always come from the rebuilt model. Results can differ when a unigram model's
    segmentations tie, because the libraries sum scores at different precisions, or when a BPE model
    merges through a piece marked as unused. Disabling ``verify`` is faster and leaves ``parity``
    null.
    """
    return _encode(docs, model_file, verify, with_decoded=False)


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Run a verified ``encode`` and then ``decode`` in one Python worker per task instead of two."""
    return _encode(docs, model_file, verify=True, with_decoded=True)


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``token_ids`` to text, adding or overwriting the ``decoded`` column.

    The result is null if the array is null or contains a null or out-of-vocabulary id. Control
    tokens are skipped. A model with byte fallback and no normalization round-trips text exactly,
    except that the word boundary marker, U+2581, is decoded as a space.
    """
    broadcast_model = _share(df, model_file)

    def decode_batch(id_lists: pa.Array) -> Iterator[pa.Array]:
        for chunk in slice_by_size(id_lists.value_lengths()):
            yield _load_codec(broadcast_model.value).decode(id_lists[chunk])

    decoded = map_column_chunked(
        decode_batch, "string", F.col("token_ids").try_cast("array<int>")
    )
    return with_struct_fields(df, F.struct(decoded.alias("decoded")))


def _encode(
    docs: DataFrame, model_file: str, verify: bool, with_decoded: bool
) -> DataFrame:
    broadcast_model = _share(docs, model_file)

    def encode_batch(texts: pa.Array) -> Iterator[pa.Array]:
        codec = _load_codec(broadcast_model.value)
        for chunk in slice_by_bytes(texts, TEXT_BYTES_PER_LOOKUP):
            columns = codec.encode(texts[chunk], verify)
            if with_decoded:
                columns["decoded"] = codec.decode(columns["token_ids"])
            yield pa.record_batch(columns).to_struct_array()

    schema = "token_ids array<int>, parity boolean" + (
        ", decoded string" if with_decoded else ""
    )
    return with_struct_fields(
        docs, map_column_chunked(encode_batch, schema, F.col("text").cast("string"))
    )


class _SentencePieceCodec:
    def __init__(self, serialized: bytes) -> None:
        model = PieceModel.parse(serialized)
        self._normalizer = model.normalizer()
        self._tokenizer = model.tokenizer()
        self._prefix = " " if model.adds_prefix else ""
        no_split = partial(split_words, kinds=UNSPLIT)
        self._split = no_split if model.spans_words() else split_before_spaces
        # A character encoded by byte fallback never merges, so it is safe as a word separator.
        nul_falls_back = model.byte_fallback and not any(
            "\0" in piece.text for piece in model.pieces
        )
        self._cache = WordCache(
            partial(encode_words, self._tokenizer, "\0" if nul_falls_back else "")
        )
        self._is_text = np.array([piece.kind != Kind.CONTROL for piece in model.pieces])
        self._unknown = [piece.kind for piece in model.pieces].index(Kind.UNKNOWN)
        self._loose = dict(
            enumerate(model.loose_characters().values(), len(model.pieces))
        )
        self._original = SentencePieceProcessor(model_proto=serialized)

    def encode(self, texts: pa.Array, verify: bool) -> dict[str, pa.Array]:
        raw_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        strings = [text.decode(errors="replace") for text in raw_bytes]
        normalized = (
            map(self._normalizer.normalize_str, strings)
            if self._normalizer
            else strings
        )
        prefixed = [
            text and self._prefix + text.replace(WORD_BOUNDARY_MARKER, " ")
            for text in normalized
        ]
        ids, offsets = self._cache.ids_of(
            self._split(pa.array(prefixed, pa.large_string()))
        )
        id_lists = [ids[start:stop] for start, stop in pairwise(offsets.tolist())]
        if self._loose:
            id_lists = list(map(self._without_loose, id_lists))
        parity = [None] * len(id_lists)
        if verify:
            reference_ids = self._original.encode(strings, num_threads=1)
            expected = [np.array(token_ids, ids.dtype) for token_ids in reference_ids]
            parity = list(map(np.array_equal, id_lists, expected))
        offsets = lengths_to_offsets([len(token_ids) for token_ids in id_lists]).astype(
            np.int32
        )
        values = np.concatenate(id_lists).view(np.int32)
        return {
            "token_ids": pa.ListArray.from_arrays(
                offsets, values, mask=texts.is_null()
            ),
            "parity": pa.array(parity, pa.bool_()),
        }

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        in_vocab = (ids >= 0) & (ids < len(self._is_text))
        is_decodable = in_vocab & self._is_text.take(ids, mode="clip")
        is_null = id_lists.is_null().to_numpy(False) | (
            np.diff(lengths_to_offsets(~in_vocab)[offsets]) > 0
        )
        decodable_ids = ids[is_decodable].tolist()
        bounds = lengths_to_offsets(is_decodable)[offsets].tolist()
        sequences = [decodable_ids[start:stop] for start, stop in pairwise(bounds)]
        texts = self._tokenizer.decode_batch(sequences, skip_special_tokens=False)
        return pa.array(texts, pa.string(), mask=is_null)

    def _without_loose(self, ids: np.ndarray) -> np.ndarray:
        """Replace unmerged out-of-vocabulary characters with their fallback ids.

        Consecutive unknown tokens are collapsed into one.
        """
        expanded = [
            piece_id
            for token_id in ids.tolist()
            for piece_id in self._loose.get(token_id, [token_id])
        ]
        collapsed = [
            token_id
            for prev_id, token_id in pairwise([None, *expanded])
            if not prev_id == token_id == self._unknown
        ]
        return np.array(collapsed, ids.dtype)


@lru_cache(maxsize=1)
def _load_codec(serialized: bytes) -> _SentencePieceCodec:
    limit_tokenizer_threads()
    return _SentencePieceCodec(serialized)


def _share(df: DataFrame, model_file: str) -> Broadcast:
    """Validate the model on the driver, then broadcast it."""
    serialized = Path(model_file).read_bytes()
    PieceModel.parse(serialized)
    return df.sparkSession.sparkContext.broadcast(serialized)

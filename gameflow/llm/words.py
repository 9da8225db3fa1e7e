"""Split batches of text into dictionary-encoded words, so each distinct word is processed once."""

import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from gameflow.llm.batches import flatten_bytes, lengths_to_offsets, concat_ranges

WHITE_SPACE = " \t\n\v\f\r"
TOKEN_ID = np.dtype("<u4")
TEXT_BYTES_PER_LOOKUP = 3 << 20

# Byte class lookup tables. A word is a run of bytes of the same class; class 0 is a delimiter.
UNSPLIT = bytes([1] * 256)
BY_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
BY_SPACE_AND_PUNCTUATION = bytes(
    BY_SPACE[byte] * (1 if byte > 127 or chr(byte).isalnum() else 2)
    for byte in range(256)
)

# Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_CACHE_BYTES = 80_000_000
_WORDS_PER_TEXT = 64
# Limits memory use: the tokenizers library holds over 100 bytes per token until a call returns.
_WORDS_PER_CALL = 1 << 12


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in order."""
        distinct = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64)[self.codes]


def split_words(texts: pa.Array, kinds: bytes = BY_SPACE) -> TokenizedTexts:
    """Split ``texts`` into words using the byte classes in ``kinds``. Null texts have no words."""
    data, offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(kinds), np.uint8)
    return _split_words(
        data, offsets, byte_classes[1:] != byte_classes[:-1], byte_classes > 0
    )


def split_before_spaces(texts: pa.Array) -> TokenizedTexts:
    """Split ``texts`` into words losslessly, keeping each word's leading spaces."""
    data, offsets = flatten_bytes(texts)
    is_space = data == ord(" ")
    return _split_words(
        data, offsets, is_space[1:] & ~is_space[:-1], np.ones(len(data), bool)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _MIXER
    values ^= values >> np.uint64(32)
    return values


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, and the per-text offsets into them.

    A non-empty text with fewer than ``n`` words gets a single hash of all its words.
    """
    word_counts = np.diff(offsets)
    starts = offsets[:-1] + (n - 1) * np.arange(len(word_counts))
    padded = np.zeros(len(hashes) + (n - 1) * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hashes
    windows = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        windows = mix64(windows + padded[shift : shift + len(windows)])
    ngram_counts = np.where(word_counts, np.maximum(word_counts - n + 1, 1), 0)
    return windows[concat_ranges(starts, ngram_counts)], lengths_to_offsets(
        ngram_counts
    )


def limit_tokenizer_threads() -> None:
    """Limit the tokenizers library to two threads in this task instead of one per core.

    Must be called before any encoding. ``spark.executorEnv.RAYON_NUM_THREADS`` overrides the limit.
    """
    os.environ.setdefault("RAYON_NUM_THREADS", "2")


def encode_texts(tokenizer: Tokenizer, texts: Iterable[str]) -> list[np.ndarray]:
    """Encode each text to token IDs, in parallel on the tokenizer's thread pool."""
    encodings = tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
    return [np.array(encoding.ids, TOKEN_ID) for encoding in encodings]


def encode_words(
    tokenizer: Tokenizer, separator: str, words: Sequence[str]
) -> list[bytes]:
    """Encode each word to token IDs as if it were a separate text.

    Encoding many words as one text is faster. If ``separator`` is a single token, words are joined
    with it and the IDs are split on it afterwards. It must never merge with an adjacent token.
    """
    (separator_ids,), batches = encode_texts(tokenizer, [separator]), list(
        batched(words, _WORDS_PER_TEXT)
    )
    if len(separator_ids) != 1:
        return [ids.tobytes() for ids in encode_texts(tokenizer, words)]
    encoded, width = [], TOKEN_ID.itemsize
    for batch, ids in zip(
        batches, encode_texts(tokenizer, map(separator.join, batches))
    ):
        data, split_offsets = (
            ids.tobytes(),
            (np.flatnonzero(ids == separator_ids[0]) * width).tolist(),
        )
        if len(split_offsets) == len(batch) - 1:
            encoded += [
                data[offset + width : end]
                for offset, end in pairwise([-width, *split_offsets, None])
            ]
        else:
            encoded += [ids.tobytes() for ids in encode_texts(tokenizer, batch)]
    return encoded


class WordCache:
    """A cache of token IDs by word, stored in Arrow batches with an 80 MB eviction threshold.

    ``encode`` maps a list of words to their IDs as ``TOKEN_ID`` bytes. Prose has a high hit rate,
    so this is much faster than encoding whole texts, and equivalent if no token spans words.
    Each lookup scans the whole cache, so pass about ``TEXT_BYTES_PER_LOOKUP`` of text at a time.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]) -> None:
        self._encode = encode
        self._known = pa.table(
            [pa.array([], pa.large_binary())] * 2, names=["word", "ids"]
        )

    def ids_of(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all words, and the per-text offsets into them."""
        if self._known.nbytes > _CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            self._known = self._known.slice(0, len(self._known) // 2)
        codes = pc.index_in(self._known["word"], value_set=words.distinct)
        cached_ids = self._known["ids"].filter(codes.is_valid())
        hits = codes.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words.distinct)), hits)
        lookup = pa.concat_arrays(
            [*cached_ids.chunks, self._learn(words.distinct.take(misses))]
        )
        lookup_indices = np.argsort(np.concatenate([hits, misses]))
        data, offsets = flatten_bytes(lookup.take(lookup_indices[words.codes]))
        return data.view(TOKEN_ID), offsets[words.offsets] // TOKEN_ID.itemsize

    def _learn(self, words: pa.Array) -> pa.Array:
        encoded = []
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            encoded += self._encode([word.decode(errors="replace") for word in batch])
        ids = pa.array(encoded, pa.large_binary())
        if encoded:
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": words, "ids": ids})]
            )
        return ids


def _split_words(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray, keep_mask: np.ndarray
) -> TokenizedTexts:
    """Split at text boundaries and after each byte flagged in ``split_mask``.

    Only parts whose first byte is flagged in ``keep_mask`` are returned.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    word_indices = np.flatnonzero(keep_mask[boundaries[:-1]])
    encoded = parts.take(word_indices).dictionary_encode()
    word_offsets = np.searchsorted(boundaries[word_indices], offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)

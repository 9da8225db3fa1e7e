"""Tests for word splitting against plain Python, and word caching against full-text encoding."""

from functools import partial
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from gameflow.llm import queries, words
from gameflow.llm.batches import slice_by_bytes
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, words_of

TEXTS = strategies.lists(
    strategies.none() | strategies.text("ab é\n\x1c\U0001f409"), max_size=9
)


def split_words_by_text(split_result):
    flat_words = [
        word.decode()
        for word in split_result.distinct.take(split_result.codes).to_pylist()
    ]
    return [flat_words[start:stop] for start, stop in pairwise(split_result.offsets)]


@settings(database=None, derandomize=True, deadline=None)
@given(TEXTS)
def test_splits_sliced_arrow_array_into_words(texts):
    sliced = pa.array(["not this", *texts], pa.string())[1:]
    assert split_words_by_text(words.split_words(sliced)) == list(map(words_of, texts))
    rejoined = map("".join, split_words_by_text(words.split_before_spaces(sliced)))
    assert list(rejoined) == [text or "" for text in texts]


def test_slices_respect_size_limits_without_splitting_texts():
    texts = pa.array(["aa", "bb", "c" * 9, None, "", "", "d"])
    slices = slice_by_bytes(texts, max_bytes=4, max_rows=3)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_empty_or_overflowing_cache_matches_uncached_encoding(monkeypatch):
    monkeypatch.setattr(words, "_CACHE_BYTES", 5000)
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    cache = words.WordCache(partial(words.encode_words, tokenizer, " ~ "))

    for texts in [
        [None],
        EDGE_CASE_TEXTS,
        [""],
        *[[generate_text(n % 7, 300), "the"] for n in range(20)],
    ]:
        ids, offsets = cache.ids_of(words.split_words(pa.array(texts, pa.string())))

        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

"""Test diffs decoded from fingerprints against Python set differences."""

import random

from xxhash import xxh64_digest

from gameflow.llm.fingerprints import (
    compare_versions,
    fingerprint,
    subtract_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, words_of
from tests.support import make_df, collect_tuples

VERSIONS_SCHEMA = "old string, new string"


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def reference_set_diff(old, new):
    def hash_paragraphs(text):
        lines = filter(words_of, (text or "").split("\n"))
        return {
            int.from_bytes(xxh64_digest(line.encode(), 42), signed=True)
            for line in lines
        }

    before = hash_paragraphs(old)
    after = hash_paragraphs(new)
    similarity = len(before & after) / len(before | after) if before | after else 1
    removed = sorted(before - after)
    added = sorted(after - before)
    return {"likeness": similarity, "removed": removed, "added": added}


def test_compare_versions_retries_until_diff_is_exact(spark, tiny_batches):
    rng = random.Random(0)
    texts = [
        make_paragraphs(rng.choices(range(60), k=rng.randrange(50))) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        make_paragraphs(range(30_000)),
        make_paragraphs(range(10_000, 45_000)),
    ]
    pairs = [*zip(texts, texts[1:]), *zip(texts, texts), (None, None)]
    versions_df = with_conflicting_columns(
        make_df(spark, pairs, VERSIONS_SCHEMA), "likeness", "cells"
    )

    actual = collect_tuples(
        versions_df.select("old", "new", compare_versions("old", "new"))
    )

    cell_counts = {diff.pop("cells") for _, _, diff in actual}
    assert actual == [(old, new, reference_set_diff(old, new)) for old, new in pairs]
    assert {24, 48, 96} < cell_counts


def test_stored_fingerprints_recover_small_diffs_in_long_texts(spark):
    long_text = make_paragraphs(range(20_000))
    pairs = [
        (long_text, make_paragraphs(range(2, 20_001))),
        (long_text, long_text),
        (long_text, make_paragraphs(range(100))),
    ]
    versions_df = make_df(spark, pairs, VERSIONS_SCHEMA)
    stored_df = versions_df.select(
        fingerprint("old"), fingerprint("new"), fingerprint("new", 4)
    )
    stored_df = make_df(
        spark,
        collect_tuples(stored_df) + [(None, None, "")],
        f"{VERSIONS_SCHEMA}, small string",
    )

    actual = collect_tuples(
        stored_df.select(
            *[subtract_fingerprints("old", column) for column in ("new", "small")]
        )
    )

    expected = [reference_set_diff(*pair) | {"cells": 24} for pair in pairs[:2]] + [
        None,
        None,
    ]
    assert actual == [(diff, None) for diff in expected]


def test_fingerprint_depends_only_on_paragraph_set(spark):
    groups = [
        [None, "", " \n"],
        ["a\nb", "b\n\na\na\n"],
        ["a"],
        ["a "],
        [make_paragraphs(range(999))],
    ]
    rows = [(group_id, text) for group_id, texts in enumerate(groups) for text in texts]
    texts_df = make_df(spark, rows, "number int, text string")

    fingerprints = set(collect_tuples(texts_df.select("number", fingerprint("text"))))

    assert len(fingerprints) == len({value for _, value in fingerprints}) == len(groups)
    assert {len(value) for _, value in fingerprints} == {512}


def test_empty_input_returns_no_rows(spark):
    versions_df = make_df(spark, [], VERSIONS_SCHEMA)
    assert not collect_tuples(
        versions_df.select(fingerprint("old"), compare_versions("old", "new"))
    )

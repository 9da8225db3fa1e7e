"""Test language profiles and distances against a reference, and check held-out accuracy."""

import zlib
from collections import Counter
from itertools import groupby

import pytest

from gameflow.llm import queries
from gameflow.llm.language_id import (
    LanguageProfiles,
    identify_language,
    filter_by_language,
    train_profiles,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, records, collect_tuples

EXAMPLES_SCHEMA = "lang string, text string"


def build_ngram_profile(texts, size):
    counts = Counter()
    for is_word, letters in groupby(" ".join(filter(None, texts)), str.isalpha):
        word = (
            f" {''.join(letter.lower()[0] for letter in letters)} " if is_word else ""
        )
        counts.update(
            word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda gram: (-counts[gram], gram))[:size]


def spell(gram):
    return "".join(chr(gram >> shift & 0x1FFFFF) for shift in (42, 21, 0)).rstrip("\0")


def nearest(text, profiles, size):
    def compute_distance(language):
        ranks = {gram: rank for rank, gram in enumerate(profiles[language])}
        return sum(
            abs(ranks[gram] - rank) if gram in ranks else size
            for rank, gram in enumerate(text_profile)
        )

    if not (text_profile := build_ngram_profile([text], size)):
        return "und", 0.0
    best_language = min(sorted(profiles), key=compute_distance)
    return best_language, 1 - compute_distance(best_language) / (
        size * len(text_profile)
    )


def test_profiles_and_distances_match_reference(spark, data_root, tiny_batches):
    cjk_text = "".join(map(chr, range(0x4E00, 0x9000)))
    examples = [
        (doc["lang"], doc["text"])
        for doc in read_input_rows(data_root, "sf0.001", "documents")[:60]
    ]
    examples += [
        (None, "never learned"),
        ("en", None),
        ("none", "123"),
        ("zh", cjk_text),
    ]
    examples += [("twin a", "qq xx"), ("twin b", "qq xx")] * 2
    texts = (
        [text for _, text in examples]
        + EDGE_CASE_TEXTS
        + [f"{'qq xx ' * 60_000}{'der ' * 200_000}"]
    )

    profiles = train_profiles(
        make_df(spark, examples, EXAMPLES_SCHEMA).repartition(3), size=50
    )
    predictions_df = identify_language(documents(spark, texts), profiles)

    expected = {
        language: build_ngram_profile(
            [text for label, text in examples if label == language], 50
        )
        for language in {language for language, _ in examples} - {None, "none"}
    }
    decoded_profiles = {
        language: list(map(spell, grams)) for language, grams in profiles.grams.items()
    }
    assert decoded_profiles == expected
    for doc_id, language, score in collect_tuples(predictions_df.drop("text")):
        assert (language, score) == pytest.approx(nearest(texts[doc_id], expected, 50))


def test_identifies_language_of_held_out_documents(spark, data_root):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_input_rows(data_root, "sf0.01", "documents")
    }

    predictions = records(queries.predict_languages(spark, f"{data_root}/sf0.01"))

    held_out = {
        row["doc_id"]: row["lang_pred"] for row in predictions if row["held_out"]
    }
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert held_out.keys() == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert len(held_out.items() & labels.items()) / len(held_out) > 0.97


def test_filters_out_texts_matching_no_target_language(spark):
    examples = [("en", "the cat and the dog"), ("de", "der Hund und die Katze")]
    profiles = train_profiles(make_df(spark, examples, EXAMPLES_SCHEMA))
    rows = [(None, "the dog")] * 2 + [
        (2, "die Katze"),
        (3, "кошка"),
        (4, "1"),
        (5, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "score", "lang_pred"
    )

    def apply_filter(*args):
        filtered_df = filter_by_language(docs_df, *args)
        assert filtered_df.columns == docs_df.columns
        return filtered_df.filter("score = 'score'").select("doc_id", "text")

    assert_same_rows(apply_filter(profiles), rows[:3])
    assert_same_rows(apply_filter(profiles, ["de"]), rows[2:3])
    assert_same_rows(apply_filter(LanguageProfiles({}, 400)), rows[:4])
    assert identify_language(docs_df, profiles).filter("score > 0.5").count() == 3


def test_empty_training_set_predicts_undetermined_language(spark):
    profiles = train_profiles(make_df(spark, [], EXAMPLES_SCHEMA))
    assert collect_tuples(identify_language(documents(spark, ["word"]), profiles)) == [
        (0, "word", "und", 0.0)
    ]
    assert not collect_tuples(
        identify_language(make_df(spark, [], DOCS_SCHEMA), profiles)
    )

"""Test the quality classifier on held-out documents and edge cases. Spam samples are synthetic."""

import zlib

import numpy as np
import pytest

from gameflow.llm import queries
from gameflow.llm.quality_classifier import TrainingConfig, fit, join_labels, score
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    records,
    collect_stage_metrics,
    collect_tuples,
    write_parquet_file,
)

EXAMPLES = "text string, label int"
LABELS = "doc_id bigint, quality int"
LABELED_TEXTS = [
    (f"{generate_text(n, 6)} {('spam', 'news')[n % 2]} today", n % 2)
    for n in range(120)
]


def scores(spark, texts, model):
    return [
        value
        for _, _, value in sorted(collect_tuples(score(documents(spark, texts), model)))
    ]


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_input_rows(data_root, "sf0.01", "labels")
    }
    held_out = {
        doc_id: label
        for doc_id, label in labels.items()
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_input_rows(data_root, "sf0.01", "documents")
    ]
    flipped_labels = labels | {doc_id: 1 - label for doc_id, label in held_out.items()}
    write_parquet_file(tmp_path / "documents.parquet", docs[::-1], DOCS_SCHEMA)
    write_parquet_file(tmp_path / "labels.parquet", flipped_labels.items(), LABELS)

    scored = queries.score_quality(spark, f"{data_root}/sf0.01").toArrow()

    predictions = {
        row["doc_id"]: row["predicted"] for row in records(scored) if row["held_out"]
    }
    assert len(scored) == len(docs)
    for label in (0, 1):
        is_correct = [
            predictions[doc_id] == label
            for doc_id in held_out
            if held_out[doc_id] == label
        ]
        assert np.mean(is_correct) > 0.9
    assert_same_rows(queries.score_quality(spark, str(tmp_path)), scored)


def test_separable_examples_lie_on_or_outside_margin(spark, tiny_batches):
    config = TrainingConfig(cost=100, max_epochs=2000, tolerance=1e-5)

    model = fit(make_df(spark, LABELED_TEXTS, EXAMPLES), config)

    train_scores = np.array(scores(spark, [text for text, _ in LABELED_TEXTS], model))
    margins = (
        np.log(train_scores / (1 - train_scores))
        / 3
        * [2 * label - 1 for _, label in LABELED_TEXTS]
    )
    assert [margins[::2].min(), margins[1::2].min()] == pytest.approx([1, 1], abs=1e-3)
    long_text = generate_text(999, 200_000)
    texts = [
        f"{prefix} {topic} today"
        for prefix in ("x", long_text)
        for topic in ("spam", "news")
    ]
    spam, news, long_spam, long_news = scores(spark, texts, model)
    assert spam < 0.3 and news > 0.7 and long_spam < long_news


def test_training_sample_respects_row_and_byte_limits(spark):
    examples_df = make_df(spark, LABELED_TEXTS, EXAMPLES)
    row_limited_model = fit(examples_df, TrainingConfig(sample_rows=1))
    byte_limited_model = fit(examples_df, TrainingConfig(sample_bytes=1))
    assert 0 < np.count_nonzero(row_limited_model.weights) < 20
    assert np.array_equal(row_limited_model.weights, byte_limited_model.weights)


def test_joins_only_valid_unambiguous_labels(spark):
    docs_df = make_df(
        spark,
        [(None, "a"), (1, None), (2, "b"), (3, "c"), (4, "d"), (4, "d")],
        DOCS_SCHEMA,
    )
    labels = [
        (None, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (3, 5),
        (4, 1),
        (4, 1),
        (9, 1),
    ]
    docs_df = with_conflicting_columns(docs_df, "label", "quality")

    joined_df = join_labels(docs_df, make_df(spark, labels, LABELS))

    assert_same_rows(joined_df, [(None, 0), ("d", 1), ("d", 1)])


@pytest.mark.parametrize(("labels", "side"), [([], 0), ([0], -1), ([1, 1, None], 1)])
def test_scores_edge_case_texts_with_single_class_or_empty_training_set(
    spark, labels, side
):
    model = fit(
        make_df(
            spark,
            [(text, label) for text in EDGE_CASE_TEXTS for label in labels],
            EXAMPLES,
        )
    )
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2), "score")

    actual = np.array(collect_tuples(score(docs_df, model).select("score")))

    assert len(actual) == 2 * len(EDGE_CASE_TEXTS)
    assert ((actual > 0) & (actual < 1) & (np.sign(actual - 0.5) == side)).all()
    assert not collect_tuples(score(docs_df.limit(0), model))


def test_join_avoids_shuffling_texts_when_labels_are_too_large_to_broadcast(
    spark, no_broadcasts
):
    rng = np.random.default_rng(0)
    docs = [(doc_id, rng.bytes(2500).hex()) for doc_id in range(400)]
    labels_df = make_df(spark, [(doc_id, doc_id % 2) for doc_id in range(300)], LABELS)
    expected = [(text, doc_id % 2) for doc_id, text in docs[:300]]

    def run_join():
        assert_same_rows(
            join_labels(make_df(spark, docs, DOCS_SCHEMA), labels_df), expected
        )

    assert (
        0 < collect_stage_metrics(spark, run_join)["shuffled_bytes"] < 300 * 5000 / 10
    )

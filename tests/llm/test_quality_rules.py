"""Tests for quality metrics against reference SQL and for each threshold. Low-quality samples are synthetic."""

import random
import re
import time

from gameflow.llm import queries, queries_sql
from gameflow.llm.quality_rules import Threshold, evaluate_quality, filter_by_quality
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    read_input_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    records,
    collect_tuples,
    write_parquet_file,
)


def test_counts_match_reference_sql_in_single_projection(spark, data_root, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a\n", "é#\t", "\n", "<|> "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{generate_text(0, 100_000)} {generate_text(0, 8)}",
    ]
    texts += [
        f"{generate_text(1, 15)} {generate_text(2, gap_words)} {generate_text(1, 15)}"
        for gap_words in (69, 70)
    ]
    texts += [doc["text"] for doc in read_input_rows(data_root, "sf0.001", "documents")]
    write_parquet_file(tmp_path / "documents.parquet", enumerate(texts), DOCS_SCHEMA)

    quality_df = queries.apply_quality_rules(spark, str(tmp_path))

    expected = run_corpus_sql(queries_sql.QUALITY_COUNTS, tmp_path)
    assert_same_rows(quality_df.select(expected.column_names), expected)
    assert quality_df.filter("base_failed AND kept").count() == 0
    assert not re.search(
        "Exchange|Python|Arrow|Generate", get_physical_plan(quality_df)
    )
    assert (
        get_physical_plan(quality_df).count("split(")
        == get_physical_plan(quality_df).count("xxhash64(")
        == 1
    )


def test_evaluates_large_document_within_time_limit(spark):
    words = [f"w{i}" for i in range(500_000)]
    docs_df = make_df(spark, [(1, " ".join(words + words[1000:1011]))], DOCS_SCHEMA)

    start_time = time.perf_counter()
    counts = collect_tuples(
        evaluate_quality(docs_df).select("n_words", "n_repeat_words")
    )

    assert counts == [(500_011, 22)]
    assert time.perf_counter() - start_time < 60


def test_low_quality_text_fails_only_the_expected_threshold(spark):
    words = generate_text(0, 100).split()
    lines = [" ".join(words[start : start + 5]) for start in range(0, 100, 5)]
    expected_failures = {
        " ".join(words[:20]): [],
        " ".join(words[:19]): ["n_words"],
        " ".join(words + words[:30]): ["repeat_word_share"],
        " ".join(word if word == "the" else word * 4 for word in words): [
            "mean_word_length"
        ],
        " ".join(words) + "#" * 10: [],
        " ".join(words) + "#" * 11: ["symbols_per_word"],
        " ".join(word for word in words if word != "the"): ["stop_word_share"],
        " ".join(f"{word} {n}" for n, word in enumerate(words, 100)): [
            "letter_word_share"
        ],
        " ".join(words).upper(): ["capital_word_share"],
        "\n".join(f"{line}\nok\nno" for line in lines): ["dup_line_share"],
        "\n".join(lines + lines[::-2]): ["dup_line_char_share"],
        "\n".join(f" •{line}" for line in lines): ["bullet_line_share"],
        "...\n".join(lines): ["ellipsis_line_share"],
    }
    quality_df = evaluate_quality(
        make_df(spark, enumerate(expected_failures), DOCS_SCHEMA)
    )
    assert (
        dict(collect_tuples(quality_df.select("text", "failed"))) == expected_failures
    )


def test_quality_filter_agrees_with_dataset_labels(spark, data_root):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_input_rows(data_root, "sf0.01", "labels")
    }
    evaluated_docs = records(queries.apply_quality_rules(spark, f"{data_root}/sf0.01"))

    def compute_pass_rate(label):
        rows = [
            doc
            for doc in evaluated_docs
            if labels.get(doc["doc_id"]) == label and doc["n_words"] >= 20
        ]
        return sum(row["kept"] for row in rows) / len(rows)

    assert compute_pass_rate(1) > 0.99 and compute_pass_rate(0) < 0.05


def test_handles_custom_thresholds_conflicting_columns_duplicates_and_empty_input(
    spark,
):
    rows = [(None, "ja nee"), (None, "ja nee"), (1, "the end"), (2, None)]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "n_words", "kept", "words"
    )
    custom_args = [Threshold("stop_word_share", least=0.5)], ["ja"]

    assert_same_rows(
        filter_by_quality(docs_df, *custom_args), docs_df.filter("NOT doc_id <=> 1")
    )
    quality_df = evaluate_quality(docs_df, []).select("n_words", "kept", "words")
    assert_same_rows(quality_df, [(2, True, "words")] * 3 + [(0, True, "words")])
    assert not collect_tuples(evaluate_quality(docs_df.limit(0)))

"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from gameflow.llm import queries
from gameflow.llm.jaccard_join import (
    SimilarityConfig,
    keep_one_per_class,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_input_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def brute_force_jaccard_join(rows):
    def extract_ngrams(text):
        words = words_of(text)
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    ngram_sets = [extract_ngrams(text) for _, text in rows]
    edges = [[] for _ in rows]
    clusters = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(ngram_sets[left] & ngram_sets[right])
        if (
            overlap
            and (similarity := overlap / len(ngram_sets[left] | ngram_sets[right]))
            >= 0.8
        ):
            is_exact_duplicate = words_of(rows[left][1]) == words_of(rows[right][1])
            edges[left].append((similarity, is_exact_duplicate))
            edges[right].append((similarity, is_exact_duplicate))
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    return [
        (
            doc_id,
            min(rows[member][0] for member in members),
            len(doc_edges),
            sum(is_exact_duplicate for _, is_exact_duplicate in doc_edges),
            max((similarity for similarity, _ in doc_edges), default=None),
        )
        for (doc_id, _), members, doc_edges in zip(rows, clusters, edges)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_chooses_most_selective_banding_that_meets_target_recall():
    for threshold, recall in [(0.8, 0.9999), (0.8, 0.9), (0.5, 0.99), (0.95, 0.999)]:
        bands, rows = SimilarityConfig(threshold=threshold, recall=recall).banding()
        assert bands * rows <= 128
        assert 1 - (1 - threshold**rows) ** bands >= recall
        assert 1 - (1 - threshold ** (rows + 1)) ** (128 // (rows + 1)) < recall
    assert SimilarityConfig(threshold=1).banding() == (1, 128)
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_counts_each_match_once_when_buckets_are_split_into_blocks(
    spark, tiny_batches, small_slices, no_broadcasts
):
    rng = random.Random(0)
    words = generate_text(1, 400).split()
    texts = [
        apply_random_edits(rng, generate_text(2, 120), rng.randrange(4))
        for _ in range(150)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        generate_text(3, 60_000),
        apply_random_edits(rng, generate_text(3, 60_000), 500),
        generate_text(3, 30_000),
    ]
    texts += [generate_text(seed, 50) for seed in range(10, 40)]
    texts += EDGE_CASE_TEXTS * 2 + ["echo " * 9, "echo " * 7]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    small_block_config = SimilarityConfig(block_texts=16, block_grams=5000)
    clusters_df = cluster_near_duplicates(
        make_df(spark, rows, DOCS_SCHEMA), small_block_config
    )

    assert_same_rows(clusters_df, brute_force_jaccard_join(rows))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(size, " ".join(words[:size])) for size in (104, 84, 67)]
    expected = [(104, 84, 1, 0, 0.8), (84, 84, 1, 0, 0.8), (67, 67, 0, 0, None)]
    assert_same_rows(
        cluster_near_duplicates(make_df(spark, rows, DOCS_SCHEMA)), expected
    )


def test_matches_brute_force_on_input_documents(spark, data_root):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_input_rows(data_root, "sf0.01", "documents")
    ]
    expected = brute_force_jaccard_join(rows)
    assert any(num_matches > num_exact for _, _, num_matches, num_exact, _ in expected)
    assert_same_rows(
        queries.find_near_duplicates(spark, f"{data_root}/sf0.01"), expected
    )


def test_keeps_one_row_per_cluster_with_edge_case_ids_and_columns(
    spark, small_slices, no_broadcasts
):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    rows = [(5, first), (3, f"{first} more"), (None, second), (1, second), (1, third)]
    rows += [(7, None), (7, None), (8, "")] + [(3, f"{first} more")] * 40
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "root", "is_first", "class_id"
    )

    deduplicated_df = keep_one_per_class(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [*rows[1:3], *rows[4:8]])
    assert set(collect_tuples(deduplicated_df.select("root", "`a.b`"))) == {
        ("root", "a.b")
    }


def test_empty_input_returns_no_rows(spark):
    assert keep_one_per_class(make_df(spark, [], DOCS_SCHEMA)).count() == 0
    assert cluster_near_duplicates(make_df(spark, [], DOCS_SCHEMA)).count() == 0

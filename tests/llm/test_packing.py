"""Test that packed sequences can be reassembled into the tokenized documents."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies
from tokenizers import Tokenizer

from gameflow.llm import queries
from gameflow.llm.packing import HarmonicPacking, Piece, pack
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.packed import assert_pieces_cover
from tests.support import assert_same_rows, make_df, get_physical_plan, records


@settings(database=None, derandomize=True, deadline=None)
@for_all(
    strategies.lists(strategies.integers(1, 300), max_size=60),
    strategies.builds(
        HarmonicPacking,
        strategies.integers(1, 128),
        strategies.integers(1, 20),
        strategies.sampled_from([0, 0.05, 1]),
    ),
)
def test_size_class_determines_piece_count_and_lengths(lengths, packing):
    input_pieces = [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(lengths)
    ]

    sequences = list(packing.fill(input_pieces))
    tokens_by_doc = defaultdict(list)

    for size_class, pieces in sequences:
        assert 0 < sum(len(piece.ids) for piece in pieces) <= packing.capacity
        if size_class < packing.classes:
            assert [packing.capacity // len(piece.ids) for piece in pieces] == [
                size_class
            ] * size_class
        for piece in pieces:
            assert piece.ids[0] == piece.start
            tokens_by_doc[piece.doc_id] += piece.ids.tolist()
    for doc_id, size in enumerate(lengths):
        assert sorted(tokens_by_doc[doc_id]) == list(range(size))


def test_documents_are_not_split_when_padding_is_unlimited():
    input_pieces = [
        Piece(size, size, 0, np.arange(size)) for size in (1025, 683, 1024, 2048)
    ]
    sequences = HarmonicPacking(max_padding=1).fill(input_pieces)
    lengths = [
        (size_class, [len(piece.ids) for piece in pieces])
        for size_class, pieces in sequences
    ]
    assert lengths == [(1, [1025]), (2, [683, 1024]), (1, [2048])]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_contain_every_token_exactly_once(spark, tiny_batches, vocabulary):
    tokenizer_path = queries.get_tokenizer_path(vocabulary)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *[generate_text(size, size) for size in range(0, 900, 30)],
    ]

    sequences_df = pack(documents(spark, texts), tokenizer_path, end_id=7)

    pieces_by_doc = defaultdict(dict)
    for sequence in records(sequences_df):
        token_ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        assert (
            len(token_ids)
            == sequence["n_tokens"]
            == sum(piece["length"] for piece in sequence["pieces"])
        )
        for piece in sequence["pieces"]:
            pieces_by_doc[piece["doc_id"]][piece["start"]] = token_ids[
                piece["offset"] :
            ][: piece["length"]]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in enumerate(texts):
        reassembled = [
            token_id
            for _, token_ids in sorted(pieces_by_doc[doc_id].items())
            for token_id in token_ids
        ]
        assert reassembled == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            7,
        ]


def test_packs_input_documents_tightly_without_shuffle(spark, data_root):
    pieces_df = queries.pack_documents(spark, f"{data_root}/sf0.01")
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_input_rows(data_root, "sf0.01", "documents")
    }

    sequence_lengths = assert_pieces_cover(pieces_df, texts)

    assert sum(sequence_lengths) / (2048 * len(sequence_lengths)) > 0.99
    assert "Exchange" not in get_physical_plan(pieces_df)


def test_packing_is_independent_of_row_order(spark):
    rows = [(size, generate_text(size, size)) for size in range(0, 900, 30)]
    forward_df, reversed_df = [
        make_df(spark, data, DOCS_SCHEMA).coalesce(1) for data in (rows, rows[::-1])
    ]
    assert_same_rows(
        queries.build_packing_report(forward_df),
        queries.build_packing_report(reversed_df),
    )


def test_handles_null_ids_duplicate_rows_extra_columns_and_empty_input(spark):
    rows = [(None, None), (1, "the"), (1, "the")]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "offset", "token_ids", "sequence_id"
    )

    pieces_df = queries.build_packing_report(docs_df).select("doc_id", "length")

    assert_same_rows(pieces_df, [(None, 1), (1, 2), (1, 2)])
    assert queries.build_packing_report(make_df(spark, [], DOCS_SCHEMA)).count() == 0

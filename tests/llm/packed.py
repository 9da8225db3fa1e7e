"""Validate a sequence packing report against the tokenizer's output."""

import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from gameflow.llm import queries
from tests.support import records


def assert_pieces_cover(pieces, texts):
    """Assert that pieces cover ``texts`` and sequences without gaps; return sequence lengths."""
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    tokens_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    rows = records(pieces)
    covered_tokens = Counter()
    sequence_lengths = Counter()
    for piece in sorted(rows, key=lambda piece: piece["start"]):
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            covered_tokens[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        covered_tokens[piece["doc_id"]] += piece["length"]
    for piece in sorted(rows, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert covered_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert all(length <= 2048 for length in sequence_lengths.values())
    return list(sequence_lengths.values())

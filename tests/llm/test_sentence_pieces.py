"""Parity tests for the reimplemented tokenizer against SentencePiece. The small models are synthetic."""

import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from gameflow.llm import queries
from gameflow.llm.piece_model import Algorithm, Kind, PieceModel
from gameflow.llm.sentence_pieces import decode, encode
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read_input_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

NORMALIZATION_CASES = [f"{' ' * n}a{' ' * n}b{' ' * n}" for n in range(40)] + [
    "▁",
    "a▁ ▁b",
    "ﬁ Ａb ①",
]


def encode_protobuf_field(field_number, value):
    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    return encode_varint(field_number * 8) + encode_varint(value)


def train_small_model(path, algorithm, byte_fallback, normalizer_spec, extra_pieces=()):
    rng = random.Random(0)
    vocab = [
        *"▁abdefgil",
        "▁a",
        "ba",
        "de",
        "▁de",
        "fi",
        "▁ba",
        "bade",
        "li",
        "▁▁",
        *extra_pieces,
    ]
    pieces = [
        ("<unk>", 0.0, Kind.UNKNOWN),
        ("<s>", 0.0, Kind.CONTROL),
        ("</s>", 0.0, Kind.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, Kind.BYTE) for byte in range(256 * byte_fallback)
    ]
    # These scores sum exactly in floating point, so rounding never breaks a tie between segmentations.
    pieces += [(piece, -rng.randrange(64, 576) / 64, Kind.NORMAL) for piece in vocab]
    pieces += [("the", 0.0, Kind.USER_DEFINED)]
    entries = [
        encode_protobuf_field(1, piece.encode())
        + encode_protobuf_field(2, score)
        + encode_protobuf_field(3, kind)
        for piece, score, kind in pieces
    ]
    specs = encode_protobuf_field(
        2,
        encode_protobuf_field(3, algorithm) + encode_protobuf_field(35, byte_fallback),
    ) + encode_protobuf_field(3, normalizer_spec)
    path.write_bytes(
        b"".join(encode_protobuf_field(1, entry) for entry in entries) + specs
    )
    return str(path)


def assert_matches_reference_without_fallback(spark, model_file, texts):
    reference = SentencePieceProcessor(model_file=model_file)

    round_trip_df = decode(
        encode(documents(spark, texts), model_file, verify=False), model_file
    )

    for _, text, ids, parity, decoded in collect_tuples(round_trip_df):
        expected = None if text is None else reference.encode(text)
        assert (text, ids, parity) == (text, expected, None)
        assert decoded == (None if text is None else reference.decode(expected))


def test_pretrained_model_matches_reference(spark, data_root, tiny_batches):
    texts = [doc["text"] for doc in read_input_rows(data_root, "sf0.001", "documents")]
    texts += [*EDGE_CASE_TEXTS, *NORMALIZATION_CASES, generate_text(0, 200_000)]
    assert_matches_reference_without_fallback(
        spark, queries.get_tokenizer_path(queries.PIECE_MODEL), texts
    )


@pytest.mark.parametrize(
    "algorithm", [Algorithm.UNIGRAM, Algorithm.BPE], ids=["unigram", "bpe"]
)
def test_byte_fallback_prefixes_and_normalizers_match_reference(
    spark, tmp_path, algorithm
):
    texts = [*EDGE_CASE_TEXTS, *NORMALIZATION_CASES, generate_text(0, 300)]
    nfkc_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    all_flags = b"".join(
        encode_protobuf_field(field_number, True) for field_number in (3, 4, 5)
    )
    model_files = [
        train_small_model(
            tmp_path / "plain", algorithm, True, encode_protobuf_field(4, False), ["a▁"]
        ),
        train_small_model(
            tmp_path / "bare", algorithm, False, encode_protobuf_field(3, False)
        ),
        train_small_model(tmp_path / "nfkc", algorithm, True, nfkc_spec + all_flags),
    ]
    for model_file in model_files:
        assert_matches_reference_without_fallback(spark, model_file, texts)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_merges_out_of_vocabulary_characters(spark, tmp_path, byte_fallback):
    model_file = train_small_model(
        tmp_path / "model", Algorithm.BPE, byte_fallback, b"", ["xy", "aë"]
    )
    assert_matches_reference_without_fallback(
        spark, model_file, ["ba", "xy", "yx", "x qxxyyq aëë", *EDGE_CASE_TEXTS]
    )


def test_flags_parity_mismatch_without_changing_token_ids(spark, tmp_path):
    # SentencePiece merges "gig" via the unused piece "gi"; the reimplementation does not.
    model_file = train_small_model(
        tmp_path / "model", Algorithm.BPE, True, b"", ["gig"]
    )
    with open(model_file, "ab") as f:
        f.write(
            encode_protobuf_field(
                1,
                encode_protobuf_field(1, b"gi")
                + encode_protobuf_field(2, -1.0)
                + encode_protobuf_field(3, Kind.UNUSED),
            )
        )
    reference = SentencePieceProcessor(model_file=model_file)

    encoded_df = encode(documents(spark, ["ba", "gig"]), model_file).select(
        "token_ids", "parity"
    )

    unmerged_ids = reference.piece_to_id([*"▁gig"])
    assert_same_rows(
        encoded_df, [(reference.encode("ba"), True), (unmerged_ids, False)]
    )


def test_dataset_documents_round_trip(spark, data_root):
    tokenized_df = queries.tokenize_documents(spark, f"{data_root}/sf0.001")
    doc_count = len(read_input_rows(data_root, "sf0.001", "documents"))
    assert (
        collect_tuples(tokenized_df.select("parity", "round_trip"))
        == [(True, True)] * doc_count
    )


def test_handles_edge_case_ids_conflicting_columns_and_empty_input(spark):
    model_file = queries.get_tokenizer_path(queries.PIECE_MODEL)
    hello_ids = SentencePieceProcessor(model_file=model_file).encode("Hello")
    expected = [([1, *hello_ids, 2], "Hello"), ([0], " ⁇ "), ([], ""), ([], "")]
    expected += [(ids, None) for ids in (None, [None], [-1], [*hello_ids, 32_000])]
    token_ids_df = make_df(spark, expected, "token_ids array<bigint>")
    docs_df = with_conflicting_columns(
        make_df(spark, [(None, "Hello")] * 2, DOCS_SCHEMA), "token_ids", "parity"
    )

    decoded_df = decode(with_conflicting_columns(token_ids_df, "decoded"), model_file)

    assert_same_rows(decoded_df.select("token_ids", "decoded"), expected)
    assert (
        collect_tuples(encode(docs_df, model_file).select("token_ids", "parity"))
        == [(hello_ids, True)] * 2
    )
    assert not collect_tuples(decode(encode(docs_df.limit(0), model_file), model_file))


@pytest.mark.parametrize(
    "damaged",
    [
        b"",
        b"\n\tcut",
        b"{}",
        encode_protobuf_field(2, encode_protobuf_field(3, Algorithm.WORD)),
    ],
)
def test_rejects_malformed_or_unsupported_model(damaged):
    with pytest.raises(ValueError, match="model"):
        PieceModel.parse(damaged)

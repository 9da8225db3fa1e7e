"""SentencePiece model parsing and conversion to a Hugging Face tokenizer."""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from itertools import count
from typing import NamedTuple

from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

WORD_BOUNDARY_MARKER = "▁"

# These values match the enums in SentencePiece's protobuf schema.
Kind = IntEnum("Kind", "NORMAL UNKNOWN CONTROL USER_DEFINED UNUSED BYTE")
Algorithm = IntEnum("Algorithm", "UNIGRAM BPE WORD CHAR")


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: Kind


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    pieces: Sequence[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a ``ModelProto`` message by field number, applying the schema's defaults."""
        fields = list(_fields(serialized))
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        algorithm = Algorithm(trainer_spec.get(3, Algorithm.UNIGRAM))
        marks_word_starts = normalizer_spec.get(5, True) and not trainer_spec.get(
            24, False
        )
        if not entries or algorithm > Algorithm.BPE or not marks_word_starts:
            raise ValueError(
                "not a unigram or BPE model that marks the starts of words"
            )
        return cls(
            pieces=[
                Piece(
                    entry[1].decode(),
                    *struct.unpack("<f", entry.get(2, bytes(4))),
                    Kind(entry.get(3, 1)),
                )
                for entry in entries
            ],
            algorithm=algorithm,
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(2, b""),
            adds_prefix=bool(normalizer_spec.get(3, True)),
            squeezes_spaces=bool(normalizer_spec.get(4, True)),
        )

    def spans_words(self) -> bool:
        """Return whether any piece crosses a word boundary."""
        return any(
            WORD_BOUNDARY_MARKER in piece.text.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.pieces
        )

    def loose_characters(self) -> dict[str, list[int]]:
        """Map out-of-vocabulary characters used in BPE merges to their fallback ids if unmerged.

        ``tokenizer`` appends these characters to the vocabulary in this order.
        """
        if self.algorithm != Algorithm.BPE:
            return {}
        known_tokens = {
            text
            for text, _, kind in self.pieces
            if kind in (Kind.NORMAL, Kind.USER_DEFINED)
        }
        merge_chars = {
            char
            for text, _, kind in self.pieces
            if kind == Kind.NORMAL
            for char in text
        }
        oov_chars = sorted(merge_chars - known_tokens)
        if not self.byte_fallback:
            return dict.fromkeys(
                oov_chars, [[piece.kind for piece in self.pieces].index(Kind.UNKNOWN)]
            )
        vocab = {piece.text: token_id for token_id, piece in enumerate(self.pieces)}
        return {
            char: [vocab[f"<0x{byte:02X}>"] for byte in char.encode()]
            for char in oov_chars
        }

    def normalizer(self) -> normalizers.Normalizer | None:
        """Return the normalizer to apply before adding the dummy prefix, or None if not needed."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            extra_space_pattern = rf"\A +|(?<![ {WORD_BOUNDARY_MARKER}])[ {WORD_BOUNDARY_MARKER}]+\z|(?<= ) +"
            steps.append(normalizers.Replace(Regex(extra_space_pattern), ""))
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that encodes normalized, prefixed text and decodes non-control ids."""
        # Spaces become boundary markers before lookup, so a token with a space never matches input.
        reserved_kinds = (Kind.UNKNOWN, Kind.CONTROL, Kind.UNUSED)
        tokens = [
            f" {text}" if kind in reserved_kinds else text
            for text, _, kind in self.pieces
        ]
        unk_id = [piece.kind for piece in self.pieces].index(Kind.UNKNOWN)
        steps = [pre_tokenizers.Metaspace(WORD_BOUNDARY_MARKER, "never", split=False)]
        if self.algorithm == Algorithm.BPE:
            tokenizer = Tokenizer(self._bpe(tokens, unk_id))
        else:
            vocab = [(token, piece.score) for token, piece in zip(tokens, self.pieces)]
            tokenizer = Tokenizer(models.Unigram(vocab, unk_id, self.byte_fallback))
            if self.byte_fallback:
                # Split literal text such as "<0x41>" so that it is not encoded as a byte token.
                steps.append(
                    pre_tokenizers.Split(Regex(r"<0x(?=\h\h>)"), "merged_with_previous")
                )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        user_tokens = [
            text for text, _, kind in self.pieces if kind == Kind.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in user_tokens]
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.ByteFallback(),
                decoders.Fuse(),
                decoders.Strip(
                    WORD_BOUNDARY_MARKER,
                    int(self.adds_prefix or self.squeezes_spaces),
                    0,
                ),
                decoders.Replace(tokens[unk_id], self.unknown_surface),
                decoders.Replace(WORD_BOUNDARY_MARKER, " "),
            ]
        )
        return tokenizer

    def _bpe(self, tokens: list[str], unk_id: int) -> models.BPE:
        """Build a BPE model, ranking merges by merged piece score, then by longest left part."""
        scores = {
            text: score for text, score, kind in self.pieces if kind == Kind.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        oov_chars = list(self.loose_characters())
        symbols = {*scores, *oov_chars}
        merges = [
            (left, right)
            for left, right in splits
            if left in symbols and right in symbols
        ]
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        vocab = {token: token_id for token_id, token in enumerate(tokens + oov_chars)}
        return models.BPE(
            vocab,
            merges,
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    stream = BytesIO(message)

    def read_bytes(size: int) -> bytes:
        if len(data := stream.read(size)) < size:
            raise ValueError("the model is cut off")
        return data

    def read_varint() -> int:
        value = 0
        for shift in count(0, 7):
            (byte,) = read_bytes(1)
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: read_bytes(4),
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("the model is not a protocol buffer message")
        yield field_number, readers[wire_type]()

"""Parse the vocabulary from a SentencePiece protobuf model file."""

import struct
from collections import defaultdict
from dataclasses import dataclass

# Piece type and model type enum values, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

# Represents a space inside pieces. Literal occurrences in the input text are also treated as spaces.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """Parsed model. A piece's id is its index in ``pieces``, and its text has ``SPACE_MARK`` replaced with spaces."""

    pieces: tuple[Piece, ...]
    adds_blank: bool
    unknown_text: str

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE model with byte fallback and no text normalization. Raise ``ValueError`` for other models."""
        model = _ProtobufMessage(content)
        trainer = _ProtobufMessage(model.value(2, b""))
        normalizer = _ProtobufMessage(model.value(3, b""))
        pieces = tuple(
            _parse_piece(_ProtobufMessage(entry)) for entry in model.values(1)
        )
        requirements = {
            "be of the merge type (BPE)": trainer.value(3, 1) == _BPE_MODEL_TYPE,
            "fall back to bytes": trainer.value(35, False),
            "put white space before words": not trainer.value(24, False),
            "map no characters": not normalizer.value(2, b"")
            and not _ProtobufMessage(model.value(5, b"")).value(2, b""),
            "keep repeated white space": not normalizer.value(4, True),
            "mark white space": normalizer.value(5, True),
            "have no user-defined or unused pieces": all(
                p.kind in (NORMAL, UNKNOWN, CONTROL, BYTE) for p in pieces
            ),
            "have no piece that spans two words": not any(
                " " in piece.text.lstrip(" ") for piece in pieces
            ),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the SentencePiece model must {' and '.join(unmet)}")
        return cls(
            pieces,
            bool(normalizer.value(3, True)),
            trainer.value(44, " ⁇ ".encode()).decode(),
        )


class _ProtobufMessage:
    """A protobuf message's fields, keyed by field number. Varints are decoded to integers; the rest stay as bytes."""

    def __init__(self, content: bytes):
        self._content = content
        self._at = 0
        self._fields = defaultdict(list)
        while self._at < len(content):
            field_number, wire_type = divmod(self._integer(), 8)
            if wire_type == 0:
                self._fields[field_number].append(self._integer())
            else:
                size = self._integer() if wire_type == 2 else 8 if wire_type == 1 else 4
                self._fields[field_number].append(content[self._at : self._at + size])
                self._at += size

    def values(self, field_number: int) -> list:
        return self._fields[field_number]

    def value(self, field_number: int, default: int | bytes) -> int | bytes:
        return (self._fields[field_number] or [default])[-1]

    def _integer(self) -> int:
        value = 0
        for i, byte in enumerate(self._content[self._at : self._at + 10]):
            value |= (byte & 0x7F) << 7 * i
            if byte < 0x80:
                self._at += i + 1
                return value
        raise ValueError("not a SentencePiece model")


def _parse_piece(message: _ProtobufMessage) -> Piece:
    (score,) = struct.unpack("<f", message.value(2, bytes(4)))
    return Piece(
        message.value(1, b"").decode().replace(SPACE_MARK, " "),
        score,
        message.value(3, NORMAL),
    )

"""Parse the parts of a SentencePiece ``.model`` file needed for encoding."""

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

SPACE_MARK = "▁"

# Field numbers and enum values from the public sentencepiece_model.proto.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_SPELLING, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


class PieceModel(NamedTuple):
    """A vocabulary. ``surfaces`` and ``scores`` are indexed by token id; pieces use a plain space for ``SPACE_MARK``.

    ``byte_ids`` is empty without byte fallback, and ``character_map`` is empty if the normaliser has no rewrite rules.
    """

    pieces: dict[str, int]
    surfaces: list[bytes]
    scores: list[float]
    byte_ids: list[int]
    unknown_id: int
    is_bpe: bool
    character_map: bytes
    adds_prefix: bool
    collapses_spaces: bool


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialised protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE or unigram model. Raise ValueError for unsupported features that would affect its output."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normalizer, denormalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    piece_types = [entry.get(_KIND, _NORMAL) for entry in entries]
    normal_pieces = {
        entry[_SPELLING].decode()
        for entry, piece_type in zip(entries, piece_types)
        if piece_type == _NORMAL
    }
    is_bpe = trainer.get(_MODEL_TYPE) == _BPE
    unsupported = {
        "a type other than BPE or unigram": trainer.get(_MODEL_TYPE, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "an incomplete byte fallback": piece_types.count(_BYTE) not in (0, 256),
        "characters only within longer pieces": (is_bpe or _BYTE not in piece_types)
        and set("".join(normal_pieces)) - normal_pieces,
        "user-defined or unused pieces": not set(piece_types)
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        "a character map for decoding": denormalizer.get(_CHARACTER_MAP),
        "trailing or unescaped spaces": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, 1),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(
            f"{path} cannot be compiled, because it has {' and '.join(found)}."
        )

    def decode_piece(piece: bytes, piece_type: int) -> bytes:
        if piece_type == _BYTE:
            return bytes([int(piece[1:-1], 16)])
        if piece_type == _UNKNOWN:
            return trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        return (
            piece.replace(SPACE_MARK.encode(), b" ") if piece_type == _NORMAL else b""
        )

    surfaces = [
        decode_piece(entry[_SPELLING], piece_type)
        for entry, piece_type in zip(entries, piece_types)
    ]
    return PieceModel(
        pieces={
            surfaces[piece_id].decode(): piece_id
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _NORMAL
        },
        surfaces=surfaces,
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        byte_ids=sorted(
            (
                piece_id
                for piece_id, piece_type in enumerate(piece_types)
                if piece_type == _BYTE
            ),
            key=surfaces.__getitem__,
        ),
        unknown_id=piece_types.index(_UNKNOWN),
        is_bpe=is_bpe,
        character_map=normalizer.get(_CHARACTER_MAP, b""),
        adds_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        collapses_spaces=bool(normalizer.get(_COLLAPSE_SPACES, 1)),
    )

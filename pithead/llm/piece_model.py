"""Load the vocabulary and settings from a SentencePiece model file."""

import io
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TYPE, USER_DEFINED, UNUSED = 3, 4, 5
MODEL_TYPE, UNIGRAM, BPE = 3, 1, 2
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model.

    `pieces` maps ids to piece text, with U+2581 replaced by a space. It excludes byte, control and unknown pieces.
    """

    processor: SentencePieceProcessor
    pieces: dict[int, str]
    scores: list[float]
    byte_ids: list[int]
    is_bpe: bool
    adds_space: bool
    rewrites_text: bool

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a unigram or BPE model file. Raise ValueError if any piece is user-defined, unused or spans words."""
        model_proto = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model_proto)
        fields = _parse_protobuf_fields(model_proto)
        trainer_spec, normalizer_spec = (
            dict(_parse_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (TRAINER, NORMALIZER)
        )
        ids = range(processor.vocab_size())
        pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in ids
            if not (
                processor.is_byte(piece_id)
                or processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
            )
        }
        piece_types = {
            dict(_parse_protobuf_fields(value)).get(PIECE_TYPE)
            for field_number, value in fields
            if field_number == PIECES
        }
        if trainer_spec.get(MODEL_TYPE, UNIGRAM) not in (
            UNIGRAM,
            BPE,
        ) or piece_types & {USER_DEFINED, UNUSED}:
            raise ValueError(
                f"{path} is not a unigram or BPE model without user-defined and unused pieces"
            )
        if any(" " in piece.lstrip() for piece in pieces.values()):
            raise ValueError(f"{path} has pieces that span words")
        return cls(
            processor=processor,
            pieces=pieces,
            scores=[processor.get_score(piece_id) for piece_id in ids],
            byte_ids=sorted(filter(processor.is_byte, ids), key=processor.id_to_piece),
            is_bpe=trainer_spec.get(MODEL_TYPE) == BPE,
            adds_space=bool(normalizer_spec.get(ADD_DUMMY_PREFIX, True)),
            rewrites_text=bool(
                normalizer_spec.get(CHARACTER_MAP)
                or normalizer_spec.get(REMOVE_EXTRA_WHITESPACES, True)
            ),
        )


def _parse_protobuf_fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into (field number, value) pairs.

    Needed because SentencePieceProcessor does not expose the model type or settings.
    """
    stream, fields = io.BytesIO(message), []

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        fields.append(
            (
                field_number,
                (
                    stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
                    if wire_type
                    else read_varint()
                ),
            )
        )
    return fields

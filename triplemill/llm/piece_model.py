"""Load a SentencePiece model file into arrays."""

import os
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from io import BytesIO
from itertools import pairwise
from pathlib import Path

import numpy as np

from triplemill.llm.batches import look_up

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        yield field_number, (
            stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )


class MergeTable:
    """The BPE merge sequence of each piece, used to determine which pieces can be adjacent.

    Row ``p`` holds the state of piece ``p`` before each merge: its first and last symbols and the merge's score.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        shape = (len(scores), max(map(len, ids)))
        self._first, self._last = np.zeros((2, *shape), np.int32)
        self._next_score = np.full(shape, -np.inf, np.float32)
        self.is_reachable = np.zeros(len(scores), bool)
        score_by_text = {
            text: scores[piece_id].item() for text, piece_id in ids.items()
        }
        score_by_pair = {}
        for text, piece_id in ids.items():
            symbols = list(text)
            for step in range(len(text)):
                if text[:step] in ids and text[step:] in ids:
                    score_by_pair[ids[text[:step]] << 32 | ids[text[step:]]] = (
                        score_by_text[text]
                    )
                self._first[piece_id, step], self._last[piece_id, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                if candidates := [
                    (-score_by_text[a + b], i)
                    for i, (a, b) in enumerate(pairwise(symbols))
                    if a + b in ids
                ]:
                    cost, position = min(candidates)
                    self._next_score[piece_id, step] = -cost
                    symbols[position : position + 2] = [
                        symbols[position] + symbols[position + 1]
                    ]
            self.is_reachable[piece_id] = len(symbols) == 1
        self._pairs = np.array(sorted(score_by_pair), np.int64)
        self._pair_scores = np.array(
            [*map(score_by_pair.get, sorted(score_by_pair)), -np.inf], np.float32
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE tokenises the concatenation of each pair of pieces back into the same two pieces.

        Replays both pieces' merges in order (highest score first, then leftmost) to check whether a merge across
        the boundary would take precedence.
        """
        is_valid_pair = np.ones(len(left), bool)
        rows = np.arange(len(left))
        i, j = np.zeros((2, len(left)), np.int64)
        while len(rows):
            a, b = left[rows], right[rows]
            boundary_pair = self._last[a, i].astype(np.int64) << 32 | self._first[b, j]
            boundary_score = self._pair_scores[look_up(self._pairs, boundary_pair)]
            left_score = self._next_score[a, i]
            right_score = self._next_score[b, j]
            is_valid_pair[rows] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            is_pending = is_valid_pair[rows] & np.isfinite(
                np.maximum(left_score, right_score)
            )
            is_left_merge = left_score >= right_score
            rows = rows[is_pending]
            i = (i + is_left_merge)[is_pending]
            j = (j + ~is_left_merge)[is_pending]
        return is_valid_pair


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    ``surfaces`` holds the bytes that each id decodes to, and ``pieces`` the ids that text is matched against.
    Bytes not covered by any piece fall back to their entry in ``byte_ids``. ``merges`` is None for a unigram model.
    """

    surfaces: list[bytes]
    scores: np.ndarray
    pieces: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    merges: MergeTable | None
    spans_words: bool
    adds_space: bool
    squeezes_spaces: bool


def load_model(path: str | None = None) -> PieceModel:
    """Load a unigram or BPE model, defaulting to ``$TOKENIZER_DIR/piece_bpe_32k.model``.

    Raises ``ValueError`` for models with normalisation rules, user-defined pieces or trailing space marks.
    """
    fields = list(
        _iter_protobuf_fields(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )
    )
    trainer, normalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER)
    )
    if trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE) or trainer.get(
        _SPACE_AS_SUFFIX
    ):
        raise ValueError(
            "only unigram and BPE models with leading space marks are supported"
        )
    if normalizer.get(_CHARACTER_MAP) or not normalizer.get(_ESCAPE_SPACES, True):
        raise ValueError("only models with identity normalisation are supported")

    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    scores = np.array(
        [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
        np.float32,
    )
    unknown_id = [entry.get(_TYPE) for entry in entries].index(_UNKNOWN)
    surfaces = [b""] * len(entries)
    ids = {}
    byte_ids = np.full(256, unknown_id, np.int32)
    for piece_id, entry in enumerate(entries):
        text, piece_type = entry[_TEXT].decode().replace(SPACE_MARK, " "), entry.get(
            _TYPE, _NORMAL
        )
        if piece_type == _NORMAL:
            surfaces[piece_id], ids[text] = text.encode(), piece_id
        elif piece_type == _BYTE:
            surfaces[piece_id] = bytes.fromhex(
                text.removeprefix("<0x").removesuffix(">")
            )
            byte_ids[surfaces[piece_id][0]] = piece_id
        elif piece_type == _UNKNOWN:
            surfaces[piece_id] = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        elif piece_type != _CONTROL:
            raise ValueError(
                f"user-defined and unused pieces such as {text!r} are not supported"
            )
    if not set("".join(ids)) <= set(ids):
        raise ValueError("every character of a piece must be a piece itself")

    merges = MergeTable(ids, scores) if trainer.get(_MODEL_TYPE) == _BPE else None
    pieces = (
        np.flatnonzero(merges.is_reachable) if merges else np.array(list(ids.values()))
    )
    spans_words = any(" " in text.lstrip(" ") for text in ids)
    whitespace_flags = (
        bool(normalizer.get(option, True))
        for option in (_DUMMY_PREFIX, _SQUEEZE_SPACES)
    )
    return PieceModel(
        surfaces,
        scores,
        pieces,
        byte_ids,
        unknown_id,
        merges,
        spans_words,
        *whitespace_flags,
    )

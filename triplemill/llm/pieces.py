"""SentencePiece encoding (via suffix-array matching) and decoding. Neither requires a shuffle.

Each task concatenates the distinct words of a batch, builds a suffix array over them and finds the occurrences of every
piece by binary search. The occurrences form the edges of a lattice. Edges are sorted by position and relaxed in that
order, vectorized across all words, so each position ends up with a backpointer to the last piece of its best path:

- In a unigram model, the edge with the highest total score is selected (Viterbi).
- In a BPE model, scores are merge priorities and are not additive. However, a sequence of pieces is the BPE encoding
  if and only if BPE leaves every adjacent pair unmerged, so the edge that does not merge with the piece selected at
  its start position is chosen.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.llm.batches import (
    to_bytes_and_offsets,
    cut,
    offsets,
    split_batches,
    slice_texts_by_size,
)
from triplemill.llm.piece_model import SPACE_MARK, PieceModel
from triplemill.llm.suffix_array import SEPARATOR, Patterns

_CACHE_SLOTS = 1_048_573
# A lattice uses over 100 bytes of memory per byte of input words.
_LATTICE_BYTES = 256 << 10


class _Encoder:
    """Per-task encoder that reuses its patterns and merge cache across batches."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._patterns = Patterns([model.surfaces[piece] for piece in model.pieces])
        self._lengths = np.array([len(surface) for surface in model.surfaces])
        self._memo = np.full(_CACHE_SLOTS, -1)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE leaves each pair unmerged, using a fixed-size cache of ``2 * pair + result`` entries."""
        pairs = left * len(self._lengths) + right
        entries = self._memo[pairs % _CACHE_SLOTS]
        if (is_miss := entries >> 1 != pairs).any():
            misses, inverse = np.unique(pairs[is_miss], return_inverse=True)
            new_entries = 2 * misses + self._model.merges.stay_apart(
                *np.divmod(misses, len(self._lengths))
            )
            entries[is_miss], self._memo[misses % _CACHE_SLOTS] = (
                new_entries[inverse],
                new_entries,
            )
        return entries & 1 == 1

    def _relax(
        self, starts: np.ndarray, pieces: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return the last piece of the best path to each position, or -1. All segments are relaxed in lockstep."""
        positions = np.arange(len(is_boundary))
        depths = positions - np.maximum.accumulate(positions * is_boundary)
        depths = depths.astype(np.min_scalar_type(depths.max()))[starts]
        order = np.argsort(depths, kind="stable")
        last_pieces = np.full(len(is_boundary), -1)
        best_scores = np.full(len(is_boundary), -np.inf)
        for depth, (start, end) in enumerate(pairwise(offsets(np.bincount(depths)))):
            sources = starts[order[start:end]]
            edges = pieces[order[start:end]]
            targets = sources + self._lengths[edges]
            selected = slice(None)
            if self._model.merges is None:
                path_scores = self._model.scores[edges] + (
                    best_scores[sources] if depth else 0.0
                )
                selected = path_scores > best_scores[targets]
                best_scores[targets[selected]] = path_scores[selected]
            elif depth:
                selected = self._stay_apart(last_pieces[sources], edges)
            last_pieces[targets[selected]] = edges[selected]
        return last_pieces

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, bounds = to_bytes_and_offsets(words)
        text = np.insert(data, bounds[1:], SEPARATOR)
        starts, pattern_indices = self._patterns.occurrences(text)
        pieces = self._model.pieces[pattern_indices]
        # Positions that no edge spans are segment boundaries: every path passes through them.
        max_ends = np.zeros(len(text) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, starts + self._lengths[pieces])
        is_boundary = np.maximum.accumulate(max_ends) <= np.arange(len(max_ends))
        last_pieces = self._relax(starts, pieces, is_boundary)

        ids = np.where(
            (max_ends[1:] == 0) & is_boundary[:-1] & (text != SEPARATOR),
            self._model.byte_ids[text],
            -1,
        )
        is_unknown = ids == self._model.unknown_id
        ids[1:][is_unknown[1:] & is_unknown[:-1]] = -1
        ends = np.flatnonzero(is_boundary & (last_pieces >= 0))
        while len(ends):
            piece_starts = ends - self._lengths[last_pieces[ends]]
            ids[piece_starts], ends = (
                last_pieces[ends],
                piece_starts[~is_boundary[piece_starts]],
            )
        positions = np.flatnonzero(ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, bounds + np.arange(len(bounds))), ids[positions]
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        if self._model.squeezes_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                " " + SPACE_MARK,
            )
        if self._model.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, bounds = to_bytes_and_offsets(self._normalize(texts))
        is_word_start = np.zeros(len(data) + 1, bool)
        if not self._model.spans_words:
            is_word_start[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_word_start[bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        words = cut(data, word_bounds).dictionary_encode()
        chunks = slice_texts_by_size(words.dictionary, _LATTICE_BYTES) or [slice(0)]
        ids_by_word = pa.concat_arrays(
            [self._encode_words(words.dictionary[chunk]) for chunk in chunks]
        ).take(words.indices)
        text_offsets = ids_by_word.offsets.take(np.searchsorted(word_bounds, bounds))
        return pa.ListArray.from_arrays(
            text_offsets, ids_by_word.values, mask=texts.is_null()
        )


def _decode(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to bytes."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, id_bounds = to_bytes_and_offsets(
        pa.array(model.surfaces, pa.large_binary()).take(ids)
    )
    bounds = id_bounds[offsets(id_lists.value_lengths().fill_null(0).to_numpy())]
    if model.adds_space or model.squeezes_spaces:
        starts = bounds[:-1][np.diff(bounds) > 0]
        first_ids = ids[np.searchsorted(id_bounds, starts, side="right") - 1]
        prefix_spaces = starts[
            (data[starts] == 0x20) & np.isin(first_ids, model.pieces)
        ]
        data = np.delete(data, prefix_spaces)
        bounds = bounds - np.searchsorted(prefix_spaces, bounds)
    return pc.if_else(id_lists.is_valid(), cut(data, bounds), None).cast(pa.binary())


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full text, returning ``(doc_id, ids, n_tokens, round_trips)`` per input row regardless of its id.

    No BOS or EOS ids are added. ``round_trips`` indicates whether decoding the ids reproduces the text. It is false
    for a literal ``▁`` and for input that the model normalizes or treats as unknown. An empty text produces no
    ids, and a null text produces nulls.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(model)
        for batch in split_batches(batches):
            ids = encoder.encode(batch["text"])
            round_trips = pc.equal(_decode(model, ids), batch["text"].cast(pa.binary()))
            columns = [
                batch["doc_id"],
                ids,
                ids.value_lengths().cast(pa.int64()),
                round_trips,
            ]
            yield pa.record_batch(columns, ["doc_id", "ids", "n_tokens", "round_trips"])

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>, n_tokens long, round_trips boolean",
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control ids produce no output, null or out-of-vocabulary ids are treated as unknown, and invalid UTF-8 is replaced
    with U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode(model, id_lists)

    return F.make_valid_utf8(decode_ids(ids).cast("string"))

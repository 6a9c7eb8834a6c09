"""Array helpers for processing Arrow batches on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Bounds per-task memory, since intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 2 << 20

# An odd multiplier for polynomial hashes of sequences.
HASH_BASE = 0x9E3779B97F4A7C15


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into slices that each total less than ``target_size``, excluding their last element."""
    starts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // target_size, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def slice_texts_by_size(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Return slices of about ``target_bytes`` each, without splitting individual texts."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts_by_size(batch["text"], target_bytes):
            yield batch[row_slice]
            # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation across tasks.
            pa.default_memory_pool().release_unused()


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, which must not contain nulls."""
    _, bounds, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(
        bounds, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def cut(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def look_up(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Encode one list of words per text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        bounds = offsets(word_lists.value_lengths().to_numpy())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            bounds - np.searchsorted(empty_indices, bounds),
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split non-null binary texts on ASCII whitespace."""
        return cls.from_lists(
            pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        )

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash for each vocabulary entry."""
        return hash_values(
            self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        ).view(np.int64)

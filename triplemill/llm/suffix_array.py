"""Find all occurrences of many short patterns in a text batch using binary search over a suffix array.

Bytes are compared in 8-byte chunks, as big-endian integers.
"""

from collections.abc import Callable, Sequence

import numpy as np

from triplemill.llm.batches import segment_ids, concat_ranges

# Terminates each string in the batch. This byte never occurs in UTF-8, so matches cannot cross string boundaries.
SEPARATOR = 0xFF


def _sort_suffixes(text: np.ndarray, chunks: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array of character start offsets, comparing up to the separator or at most ``depth`` bytes."""
    ends = np.flatnonzero(text == SEPARATOR)
    suffix_lengths = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text))
    suffixes = np.flatnonzero((text & 0xC0 != 0x80) & (suffix_lengths > 0))
    suffixes = suffixes[np.argsort(chunks[suffixes])]
    ranks = np.arange(len(suffixes))
    groups = np.zeros(len(suffixes), np.int64)
    for offset in range(8, depth, 8):
        is_active = suffix_lengths[suffixes[ranks]] >= offset
        ranks = ranks[is_active]
        groups = groups[is_active]
        prev_chunks = chunks[suffixes[ranks] + offset - 8]
        groups = np.cumsum(
            (groups != np.roll(groups, 1)) | (prev_chunks != np.roll(prev_chunks, 1))
        )
        suffixes[ranks] = suffixes[ranks][
            np.lexsort((chunks[suffixes[ranks] + offset], groups))
        ]
    return suffixes


def _bisect(
    chunks: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    compare: Callable,
    keys: np.ndarray,
) -> np.ndarray:
    """Binary search each ``[low, high)`` range for the first rank where ``compare(chunk, key)`` is false."""
    while (is_active := low < high).any():
        mid = (low + high) // 2
        is_before = is_active & compare(chunks[suffixes.take(mid, mode="clip")], keys)
        low = np.where(is_before, mid + 1, low)
        high = np.where(is_before, high, mid)
    return low


class Patterns:
    """Multi-pattern matcher for non-empty UTF-8 strings."""

    def __init__(self, patterns: Sequence[bytes]):
        self._lengths = np.array([len(pattern) for pattern in patterns])
        self._depth = 8 * -(-int(self._lengths.max()) // 8)
        self._least, self._greatest = (
            self._filled(patterns, pad_byte) for pad_byte in (b"\x00", b"\xff")
        )

    def _filled(self, patterns: Sequence[bytes], pad_byte: bytes) -> np.ndarray:
        padded = b"".join(pattern.ljust(self._depth, pad_byte) for pattern in patterns)
        return np.frombuffer(padded, ">u8").astype(np.uint64).reshape(len(patterns), -1)

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and pattern index of every match in a buffer of separator-terminated strings."""
        padded = np.append(text, np.full(self._depth + 8, SEPARATOR, np.uint8))
        chunks = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,)).astype(
            np.uint64
        )
        suffixes = _sort_suffixes(text, chunks, self._depth)
        low = np.zeros(len(self._lengths), np.int64)
        high = np.full(len(self._lengths), len(suffixes))
        for level in range(self._depth // 8):
            active_idx = np.flatnonzero((self._lengths > 8 * level) & (low < high))
            search_args = (
                chunks[8 * level :],
                suffixes,
                low[active_idx],
                high[active_idx],
            )
            low[active_idx] = _bisect(
                *search_args, np.less, self._least[active_idx, level]
            )
            high[active_idx] = _bisect(
                *search_args, np.less_equal, self._greatest[active_idx, level]
            )
        return suffixes[concat_ranges(low, high - low)], segment_ids(high - low)

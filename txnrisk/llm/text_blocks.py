"""Vectorized operations on batches of UTF-8 encoded text."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordRanges(NamedTuple):
    """Byte ranges of words. Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBlock:
    """Texts in one contiguous byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Create a view of an Arrow string or binary array, treating nulls as empty strings."""
        values = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def cut(self, bounds: np.ndarray) -> pa.LargeBinaryArray:
        """Return zero-copy slices of the buffer between consecutive ``bounds``."""
        buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)

    def text_starts(self) -> np.ndarray:
        """Return the start offset of each non-empty text."""
        return self.offsets[:-1][np.diff(self.offsets) > 0]

    def is_space(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes (space, and tab through carriage return)."""
        return (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)

    def lower_case(self) -> np.ndarray:
        """Return the bytes with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return self.data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A"))

    def words(self) -> WordRanges:
        """Return the byte ranges of words delimited by ASCII whitespace."""
        in_word = ~self.is_space()
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return WordRanges(starts, ends, np.searchsorted(starts, self.offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_words(data: np.ndarray, words: WordRanges) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
    lengths = words.ends - words.starts
    if not len(lengths):
        return np.empty(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = segment_positions(chunk_counts) << 3
    values = uint64_windows[np.repeat(words.starts, chunk_counts) + chunk_offsets]
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    values &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    values += remaining_bytes.view(np.uint64) * GOLDEN_RATIO
    return np.add.reduceat(mix64(values), np.cumsum(chunk_counts) - chunk_counts)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment: lengths 2, 0, 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive ``offsets``, which must cover the whole array."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), np.result_type(values, np.int64))
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums

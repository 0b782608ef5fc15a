"""Compressed integer sequences that support vectorised, in-place lookup and search.

A sequence is stored as a few *sections*: length-prefixed arrays of 64-bit words. The readers are
views of those words, so they work on a memory-mapped file without decompressing it.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from labqc.llm.batches import sizes_to_offsets

# Lookup table of the set-bit positions in each byte value, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
)


def join_sections(sections: Iterable[np.ndarray]) -> bytes:
    """Serialise sections to bytes, prefixing each with its length."""
    parts = (
        part for section in sections for part in (np.array([len(section)]), section)
    )
    return b"".join(part.astype("<i8").tobytes() for part in parts)


def split_sections(content: pa.Buffer | bytes) -> Iterator[np.ndarray]:
    """Yield a zero-copy view of each section in ``content``, in order."""
    words = np.frombuffer(content, "<i8")
    while len(words):
        yield words[1 : 1 + words[0]]
        words = words[1 + words[0] :]


class PackedInts:
    """Integers bit-packed at the minimum width for their range, which must be at most 56 bits."""

    @staticmethod
    def sections(values: np.ndarray) -> list[np.ndarray]:
        """Encode ``values`` as sections."""
        min_value = int(values.min()) if len(values) else 0
        residuals = (values - min_value).astype(np.uint64)
        width = int(residuals.max(initial=0)).bit_length()
        bit_offsets = np.arange(len(values)) * width
        shifts = (bit_offsets & 63).astype(np.uint64)
        words = np.zeros(len(values) * width // 64 + 2, np.uint64)
        np.add.at(words, bit_offsets >> 6, residuals << shifts)
        np.add.at(words, (bit_offsets >> 6) + 1, residuals >> 1 >> (63 - shifts))
        return [np.array([min_value, width]), words.view(np.int64)]

    def __init__(self, sections: Iterator[np.ndarray]):
        self._least, self._width = next(sections).tolist()
        words = next(sections)
        self._word_at_byte = np.ndarray((words.nbytes - 7,), "<i8", words, strides=(1,))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        ) + self._least


class EliasFano:
    """Non-decreasing integers, Elias-Fano encoded in about ``2 + log2(max / count)`` bits each.

    The low bits of each value are bit-packed. The high parts are unary coded in a bit vector: a
    zero starts the bucket for each possible high part, followed by a one per value in that bucket.
    Cumulative counts of zeros and ones locate the word that holds the bit of any given rank.
    """

    @staticmethod
    def sections(values: np.ndarray) -> list[np.ndarray]:
        """Encode ``values``, which must be non-negative, as sections."""
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        num_buckets = (max_value >> low_bits) + 1
        bits = np.zeros(((num_buckets + len(values)) // 64 + 2) * 64, bool)
        bits[(values >> low_bits) + np.arange(len(values)) + 1] = True
        highs = np.packbits(bits, bitorder="little").view("<i8")
        lows = PackedInts.sections(values & (1 << low_bits) - 1)
        return [np.array([low_bits, num_buckets]), highs, *lows]

    def __init__(self, sections: Iterator[np.ndarray]):
        self._low_bits, self._beyond = next(sections).tolist()
        self._highs = next(sections)
        self._lows = PackedInts(sections)
        self._ones_before = sizes_to_offsets(
            np.bitwise_count(self._highs.view("<u8")).astype(np.int64)
        )
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, bit=1) - indices - 1 << self._low_bits
            | self._lows[indices]
        )

    def find(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the index of each target, or -1 if it is not in its ``[start, end)`` index range.

        Uses successor search: the target's high part locates its bucket directly, then a binary
        search over the bucket's low bits finds the first value that is not smaller.
        """
        high = np.minimum(targets >> self._low_bits, self._beyond)
        low = targets & (1 << self._low_bits) - 1
        successors = np.maximum(self._select(high, bit=0) - high, starts)
        ends = np.minimum(self._select(high + 1, bit=0) - high - 1, ends)

        active = np.flatnonzero(successors < ends)
        left, right = successors[active], ends[active]
        while len(active):
            middle = left + right >> 1
            is_smaller = self._lows[middle] < low[active]
            left = np.where(is_smaller, middle + 1, left)
            right = np.where(is_smaller, right, middle)
            successors[active] = left
            unresolved = np.flatnonzero(left < right)
            active = active[unresolved]
            left = left[unresolved]
            right = right[unresolved]

        found = successors < ends
        found[found] = self._lows[successors[found]] == low[found]
        return np.where(found, successors, -1)

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the bit-vector positions of the ones or zeros (per ``bit``) with these ranks."""
        cumulative_counts = self._ones_before if bit else self._zeros_before
        word_indices = np.searchsorted(cumulative_counts, ranks, side="right") - 1
        words = self._highs[word_indices] if bit else ~self._highs[word_indices]
        ranks = (ranks - cumulative_counts[word_indices]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count(
                words >> bit_offsets & (1 << half_width) - 1
            )
            in_upper_half = (ranks >= lower_popcount).view(np.uint8)
            ranks -= in_upper_half * lower_popcount
            bit_offsets += in_upper_half * half_width
        return (
            (word_indices << 6)
            + bit_offsets
            + _SET_BIT_POSITIONS[words >> bit_offsets & 255, ranks]
        )

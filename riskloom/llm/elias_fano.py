"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_ONE = np.uint64(1)
# _SET_BIT[byte, n] is the position of the byte's n-th set bit.
_SET_BIT = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """Stores n values up to u in about 3 + log2(u / n) bits each. The arrays are read-only and can be memory-mapped.

    Attributes:
        shape: The number of values and the number of low bits per value.
        low: The packed low bits of all values.
        high: A bit vector in which the i-th value sets bit i + (value >> low bits).
        ones_before: The number of set bits before each word of ``high``.
    """

    shape: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of non-negative integers."""
        values = np.ascontiguousarray(values, np.int64)
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max(0, (max_value // max(count, 1)).bit_length() - 1)

        low = np.zeros(count * width // 64 + 2, np.uint64)
        low_bits = (values & (1 << width) - 1).view(np.uint64)
        bit_offsets = np.arange(count) * width
        shifts = (bit_offsets & 63).view(np.uint64)
        np.add.at(low, bit_offsets >> 6, low_bits << shifts)
        np.add.at(low, (bit_offsets >> 6) + 1, low_bits >> _ONE >> (63 - shifts))

        high = np.zeros((count + (max_value >> width)) // 64 + 2, np.uint64)
        positions = (values >> width) + np.arange(count)
        np.add.at(high, positions >> 6, _ONE << (positions & 63).view(np.uint64))
        popcounts = np.bitwise_count(high)
        return cls(
            np.array([count, width]),
            low,
            high,
            np.cumsum(popcounts, dtype=np.uint32) - popcounts,
        )

    def __len__(self) -> int:
        return int(self.shape[0])

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (
            self._select(indexes, ones=True) - indexes
        ) << self._width | self._low_bits(indexes)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        num_zeros = 64 * len(self.high) - len(self)
        buckets = np.minimum(targets >> self._width, num_zeros - 1)
        target_low_bits = targets & (1 << self._width) - 1
        # Values with the same high bits lie between two consecutive zeros.
        prev_buckets = np.maximum(buckets - 1, 0)
        indexes = np.where(
            buckets > 0, self._select(prev_buckets, ones=False) - prev_buckets, 0
        )
        bucket_ends = self._select(buckets, ones=False) - buckets

        active = np.flatnonzero(indexes < bucket_ends)
        low, high = indexes[active], bucket_ends[active]
        while len(active):
            middle = (low + high) >> 1
            below_target = self._low_bits(middle) < target_low_bits[active]
            low = np.where(below_target, middle + 1, low)
            high = np.where(below_target, high, middle)
            indexes[active] = low
            unresolved = np.flatnonzero(low < high)
            active = active[unresolved]
            low = low[unresolved]
            high = high[unresolved]
        return indexes, (indexes < bucket_ends) & (
            self._low_bits(indexes) == target_low_bits
        )

    @property
    def _width(self) -> int:
        return int(self.shape[1])

    @cached_property
    def _bits_before(self) -> dict[bool, np.ndarray]:
        ones = self.ones_before.astype(np.int64)
        return {True: ones, False: 64 * np.arange(len(ones)) - ones}

    def _low_bits(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self._width
        word_indexes = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        bits = self.low[word_indexes] >> shifts | self.low[
            word_indexes + 1
        ] << _ONE << (63 - shifts)
        return bits.view(np.int64) & (1 << self._width) - 1

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions in ``high`` of the ones (or zeros) with the given ranks."""
        prefix_counts = self._bits_before[ones]
        word_indexes = np.searchsorted(prefix_counts, ranks, side="right") - 1
        bits = self.high[word_indexes] if ones else ~self.high[word_indexes]
        remaining = (ranks - prefix_counts[word_indexes]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_popcounts = np.bitwise_count(bits & np.uint64((1 << half_width) - 1))
            in_upper_half = remaining >= lower_popcounts
            shifts = in_upper_half * np.uint8(half_width)
            remaining -= in_upper_half * lower_popcounts
            bit_offsets += shifts
            bits >>= shifts
        return (
            word_indexes * 64
            + bit_offsets
            + _SET_BIT[bits.view(np.int64) & 255, remaining]
        )

"""Succinct data structures that are queried without decompression. All queries are vectorized."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lanecast.llm.arrays import lengths_to_offsets

_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(64)], np.uint64)


def _pack_bits_to_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padded with at least one trailing word of zeros."""
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view("<u8")


@dataclass(frozen=True)
class BitVector:
    """A packed rank/select bit vector that stores the number of ones before each word."""

    words: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def pack(cls, bits: np.ndarray) -> "BitVector":
        """Pack fewer than 2**31 booleans."""
        words = _pack_bits_to_words(bits)
        return cls(
            words, lengths_to_offsets(np.bitwise_count(words))[:-1].astype("<i4")
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        word_indices = positions >> 6
        rank_in_word = np.bitwise_count(
            self.words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return self.ones_before.take(word_indices) + rank_in_word

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks.

        Only words between the smallest and largest rank are scanned, so batch nearby ranks.
        """
        if not ranks.size:
            return ranks
        prefix_counts = self.ones_before if bit else self._zeros_before
        first, last = (
            np.searchsorted(prefix_counts, [ranks.min(), ranks.max()], "right") - 1
        )
        span = self.words[first : last + 1]
        bits = np.unpackbits((span if bit else ~span).view(np.uint8), bitorder="little")
        return (
            np.flatnonzero(bits.view(bool))[ranks - prefix_counts[first]] + 64 * first
        )

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self.words)) - self.ones_before


def _split(
    values: np.ndarray, bit: int
) -> tuple[tuple[int, BitVector, int], np.ndarray]:
    """Return one level of a pointerless wavelet tree and the values reordered for the next."""
    is_set = (values & 1 << bit) != 0
    level = bit, BitVector.pack(is_set), len(is_set) - np.count_nonzero(is_set)
    return level, values[np.argsort(is_set, kind="stable")]


def huffman_lengths(counts: np.ndarray) -> np.ndarray:
    """Return each symbol's Huffman code length in bits, or 0 if the symbol never occurs."""
    used_symbols = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    weights = counts[used_symbols]
    tree_ids = np.arange(len(used_symbols))
    while len(weights) > 1:
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        tree_ids = np.argsort(order)[tree_ids]
        # Trees weighing no more than the lightest pair are merged before that pair merges again.
        n_paired = np.searchsorted(weights, weights[0] + weights[1], "right") // 2 * 2
        lengths[used_symbols] += tree_ids < n_paired
        tree_ids = np.where(
            tree_ids < n_paired, tree_ids // 2, tree_ids - n_paired // 2
        )
        weights = np.append(
            weights[:n_paired:2] + weights[1:n_paired:2], weights[n_paired:]
        )
    return np.maximum(lengths, counts > 0)


class HuffmanWaveletTree:
    """A Huffman-shaped wavelet tree, stored level by level (Claude, Navarro and Ordóñez, 2015).

    The levels use less than one bit per value above the entropy, and lookups of frequent symbols
    visit few levels. Codes are assigned so that values whose code ends on a level sort last.
    """

    def __init__(self, values: np.ndarray, max_symbol: int):
        counts = np.bincount(values, minlength=max_symbol + 1)
        self._lengths = huffman_lengths(counts)
        depth = int(self._lengths.max())
        self._codes = np.zeros(len(counts), np.min_scalar_type(2**depth))
        nodes = self._codes[:1].copy()
        for bit in range(depth):
            leaves = np.flatnonzero(self._lengths == bit + 1)
            nodes = np.r_[nodes, nodes | 1 << bit]
            nodes, self._codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])

        self._levels, codes = [], self._codes[values]
        for bit in range(depth):
            level, codes = _split(codes[: counts[self._lengths > bit].sum()], bit)
            self._levels.append(level)
        starts = self._descend(np.arange(len(counts)), np.zeros(len(counts), np.int64))
        self._shifts = (lengths_to_offsets(counts)[:-1] - starts).astype(np.int32)

    @property
    def coded_bits(self) -> int:
        """The size of the levels in bits, excluding rank counters and per-symbol tables."""
        return sum(8 * level.words.nbytes for _, level, _ in self._levels)

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        order = np.argsort(self._lengths.take(symbols), kind="stable")
        codes = self._codes.take(symbols[order])
        lengths = self._lengths.take(symbols[order])
        positions = positions.take(order, axis=-1) * (lengths > 0)
        n_finished = np.searchsorted(
            lengths, np.arange(len(self._levels), dtype=np.uint8), "right"
        )
        for bit, level, n_zeros in self._levels:
            active = positions[..., n_finished[bit] :]
            ranks = level.rank(active)
            active -= ranks
            active += (codes[n_finished[bit] :] & 1 << bit != 0) * (
                n_zeros + ranks - active
            )
        result = np.empty_like(positions)
        result[..., order] = positions
        return result

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the count of values below each symbol plus its rank at each position."""
        return self._descend(symbols, positions) + self._shifts.take(symbols)


class RangeMinWaveletTree:
    """A balanced wavelet tree, most significant bit first, for range minimum queries."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max()).bit_length())):
            level, values = _split(values, bit)
            self._levels.append(level)

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty half-open range ``[ranges[0], ranges[1])``."""
        minima = np.zeros(ranges.shape[1], np.int64)
        for bit, level, n_zeros in self._levels:
            ranks = level.rank(ranges)
            ranges = ranges - ranks
            only_ones = (ranges[0] == ranges[1]).astype(np.int64)
            ranges += only_ones * (n_zeros + ranks - ranges)
            minima += only_ones << bit
        return minima


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded non-decreasing sequence: packed low bits and unary-coded high bits."""

    low_width: int
    lows: np.ndarray
    highs: BitVector

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of values in ``[0, 2**56)``."""
        count, max_value = len(values), int(values[-1])
        low_width = max(1, (max_value // count).bit_length() - 1)
        as_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
        lows = np.unpackbits(as_bytes, axis=1, count=low_width, bitorder="little")
        # The zero of rank b precedes values with high bits b. The last bucket is an empty sentinel.
        highs = np.zeros((max_value >> low_width) + count + 3, bool)
        highs[(values >> low_width) + np.arange(1, count + 1)] = True
        return cls(low_width, _pack_bits_to_words(lows), BitVector.pack(highs))

    def _low(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            self.lows.nbytes - 7, "<i8", self.lows, strides=(1,)
        )
        bit_offsets = indices * self.low_width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.low_width) - 1
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.highs.select(1, indices) - indices - 1
        ) << self.low_width | self._low(indices)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        n_zeros = 64 * len(self.highs.words) - int(self.highs.ones_before[-1])
        buckets = np.minimum(values >> self.low_width, n_zeros - 2)
        target_lows = values & (1 << self.low_width) - 1
        edges = np.stack([buckets, buckets + 1])
        first, end = self.highs.select(0, edges) - edges
        # Binary search on the low bits within each bucket, which rarely holds more than two values.
        rows = np.flatnonzero(first < end)
        low = first[rows]
        high = end[rows]
        targets = target_lows[rows]
        while len(rows):
            middle = (low + high) >> 1
            is_below = self._low(middle) < targets
            low += is_below * (middle + 1 - low)
            high = middle + is_below * (high - middle)
            first[rows], active = low, np.flatnonzero(low < high)
            rows = rows[active]
            low = low[active]
            high = high[active]
            targets = targets[active]
        return first, (first < end) & (self._low(first) == target_lows)

"""A compressed FM-index over one shard's passages, with matching statistics by backward search.

The index stores neither the text nor its suffix array. It holds the Burrows-Wheeler transform in
an entropy-coded wavelet tree, the passage ID of each suffix in a balanced wavelet tree, and the
longest common prefix (LCP) array, which is used to shorten a match that cannot be extended
(Ohlebusch, Gog and Kügel, 2010).
"""

import numpy as np

from lanecast.llm.succinct import RangeMinWaveletTree, HuffmanWaveletTree


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP array of adjacent suffixes.

    The text must end with a unique sentinel symbol.
    """
    ranks = [text]
    while True:
        keys = ranks[-1].astype(np.int64) << 32
        prefix_len = 2 ** (len(ranks) - 1)
        keys[:-prefix_len] |= ranks[-1][prefix_len:]
        suffixes = np.argsort(keys)
        is_new_rank = np.diff(keys[suffixes], prepend=-1) != 0
        if is_new_rank.all():
            break
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffixes] = np.cumsum(is_new_rank)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]) * 2**level
    return suffixes, lcp


def _build_min_segment_tree(values: np.ndarray) -> np.ndarray:
    """Build a range-minimum segment tree in heap layout, padding the leaves with zeros."""
    levels = [np.zeros(2 ** len(values).bit_length(), np.min_scalar_type(values.max()))]
    levels[0][: len(values)] = values
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    return np.concatenate([levels[-1], *reversed(levels)])


class FmIndex:
    """FM-index over concatenated, offset-delimited passages of symbols from 1 to ``alphabet``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, alphabet: int):
        n_passages = len(offsets) - 1
        text = np.insert(symbols.astype(np.int32), offsets[1:], 0)
        passage_ids = np.repeat(
            np.arange(n_passages, dtype=np.int32), np.diff(offsets) + 1
        )
        # Each terminator sorts as a distinct symbol, so no common prefix spans two passages.
        suffixes, lcp = _build_suffix_and_lcp_arrays(
            np.where(text == 0, passage_ids, text + n_passages)
        )
        self._size = len(text)
        self._preceding = HuffmanWaveletTree(text[suffixes - 1], alphabet)
        self._passages = RangeMinWaveletTree(passage_ids[suffixes])
        self._minima = _build_min_segment_tree(np.append(0, lcp))

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix with more occurrences."""
        tree = self._minima
        n_leaves = len(self._minima) // 2
        start_lcp, end_lcp = tree[n_leaves + intervals]
        lengths = np.maximum(start_lcp, end_lcp)
        bounds = np.where(start_lcp >= end_lcp, *intervals)
        parent_intervals = np.repeat([[0], [self._size]], len(lengths), axis=1)

        # Ascend, then descend, to find the previous and next smaller LCP values around each bound.
        nonzero = np.flatnonzero(lengths)
        side = np.array([[0], [1]])
        nodes = np.tile(n_leaves + bounds[nonzero], (2, 1))
        length = lengths[nonzero]
        while (ascending := (nodes & 1 == side) | (tree[nodes ^ 1] >= length)).any():
            nodes >>= ascending
        nodes ^= 1
        while (is_internal := nodes < n_leaves).any():
            near_child = np.where(is_internal, 2 * nodes + 1 - side, nodes)
            nodes = near_child ^ (tree[near_child] >= length)
        parent_intervals[:, nonzero] = nodes - n_leaves
        return parent_intervals, lengths

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and first passage of the longest match starting at each query position.

        Query ``i`` may match only in the first ``limits[i]`` passages. All queries are searched
        in one vectorized pass, from right to left.
        """
        lengths, sources = np.zeros((2, len(symbols)), np.int32)
        queries = np.flatnonzero(np.diff(offsets))
        pos = offsets[queries + 1] - 1
        match_len = np.zeros(len(queries), np.int64)
        intervals = np.repeat([[0], [self._size]], len(queries), axis=1)
        while len(queries):
            narrowed = self._preceding.sorted_place(
                symbols[pos].astype(np.int64), intervals
            )
            source = self._passages.minimum(narrowed)
            extends = (narrowed[0] < narrowed[1]) & (source < limits[queries])
            must_shorten = ~extends & (match_len > 0)
            intervals = np.where(extends, narrowed, intervals)
            match_len = match_len + extends
            lengths[pos[extends]], sources[pos[extends]] = (
                match_len[extends],
                source[extends],
            )
            intervals[:, must_shorten], match_len[must_shorten] = self._shorten(
                intervals[:, must_shorten]
            )
            pos = pos - ~must_shorten
            if not (active := pos >= offsets[queries]).all():
                queries = queries[active]
                pos = pos[active]
                match_len = match_len[active]
                intervals = intervals.compress(active, axis=1)
        return lengths, sources

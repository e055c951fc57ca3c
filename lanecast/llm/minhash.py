"""Shingling, MinHash signatures, and a sequential Bayesian test for pruning candidate pairs.

The test follows BayesLSH (Satuluri and Parthasarathy, 2012). Under a uniform prior, the similarity
of a pair that matches on m of n hashes has a Beta(m + 1, n - m + 1) posterior. Hashes are compared
in batches, and a pair is pruned as soon as too little posterior mass lies above the threshold.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from lanecast.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from lanecast.llm.words import RollingHasher, Words

HASH_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Banding and pruning may each miss a pair at the threshold with ``miss_probability``. Bands are
    as selective as that false negative rate allows within about ``max_hashes`` hashes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    max_hashes: int = 288
    batch_hashes: int = 32

    def _bands_for(self, rows: int) -> int:
        band_miss_prob = 1 - self.threshold**rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @cached_property
    def band_rows(self) -> int:
        """Number of hashes per band."""
        feasible_rows = (
            rows
            for rows in range(1, 33)
            if rows * self._bands_for(rows) <= self.max_hashes
        )
        return max(feasible_rows, default=1)

    @property
    def bands(self) -> int:
        """Number of bands per signature."""
        return self._bands_for(self.band_rows)

    @cached_property
    def checks(self) -> list[tuple[slice, int]]:
        """Each batch of hashes, with the minimum cumulative matches needed to avoid pruning."""
        num_hashes = self.bands * self.band_rows
        t = self.threshold
        batches = list(pairwise([*range(0, num_hashes, self.batch_hashes), num_hashes]))
        checks = []
        for start, n in batches:
            # The posterior P(similarity >= t) equals P(Binomial(n + 1, t) <= m).
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            cdf = accumulate(pmf)
            min_matches = sum(
                prob < self.miss_probability / len(batches) for prob in cdf
            )
            checks.append((slice(start, n), min_matches))
        return checks

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text with at least one but fewer than ``shingle_words`` words forms a single shingle.
        """
        words = Words.split(texts, fold_case=True)
        widths = np.minimum(words.counts, self.shingle_words)
        counts = words.counts - widths + (widths > 0)
        hashes = RollingHasher(words)(
            concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
        )
        sorted_hashes = (
            np.sort(hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        )
        return [shingles[run_starts(shingles)] for shingles in sorted_hashes]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set: the low bits of each min-hash, or zeros if it is empty."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        non_empty = sizes > 0
        values = np.concatenate(shingle_sets).astype(np.uint32) | 1
        multipliers = splitmix64(
            np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64)
        )
        starts = lengths_to_offsets(sizes)[:-1][non_empty]
        hash_buffer = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=hash_buffer), starts
            )
            for multiplier in multipliers.astype(np.uint32) | 1
        ]
        signatures = np.zeros((len(shingle_sets), len(multipliers)), HASH_TYPE)
        signatures[non_empty] = np.transpose(min_hashes) >> 1
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a hash key for each band of each signature."""
        weights = splitmix64(np.arange(1, self.band_rows + 1, dtype=np.uint64))
        return signatures.reshape(len(signatures), -1, self.band_rows) @ weights

    def survivors(
        self, signatures: np.ndarray, pivot: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidate rows that pass every pruning check against the pivot row."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self.checks:
            if not len(candidates):
                break
            matches += (signatures[candidates, batch] == signatures[pivot, batch]).sum(
                axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def is_reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether exact Jaccard similarity meets the threshold, using integer arithmetic."""
        threshold = Fraction(str(self.threshold))
        return intersection * threshold.denominator >= union * threshold.numerator

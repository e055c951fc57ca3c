"""Tokenize a batch of texts into words, and hash words and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from lanecast.llm.arrays import from_bytes, splitmix64, concat_ranges, to_bytes

# Regular expression for the ASCII whitespace characters that delimit words.
SEPARATOR = r"[\x20\x09-\x0D]"

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as byte ranges. Text ``i`` starts at word ``bounds[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, fold_case: bool = False) -> "Words":
        """Split non-null texts into words. ``fold_case`` lowercases A-Z only."""
        data, offsets = to_bytes(texts)
        if fold_case:
            data = data + (data - ord("A") < 26) * np.uint8(32)
        is_word_byte = (data != ord(" ")) & (data - ord("\t") > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return from_bytes(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts

        def update_hash(
            state: np.ndarray, starts: np.ndarray, remaining: np.ndarray
        ) -> np.ndarray:
            return splitmix64(
                state ^ (u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            )

        hashes = update_hash(
            lengths.astype(np.uint64) * np.uint64(_HASH_BASE), self.starts, lengths
        )
        for offset in range(8, _LONG_WORD_BYTES, 8):
            idx = np.flatnonzero(lengths > offset)
            hashes[idx] = update_hash(
                hashes[idx], self.starts[idx] + offset, lengths[idx] - offset
            )
        for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``width``-word window in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


class RollingHasher:
    """A polynomial rolling hash that uses prefix sums to hash any word span in constant time."""

    def __init__(self, words: Words):
        num_words = len(words.starts)
        powers = np.cumprod(np.full(num_words, _HASH_BASE, np.uint64))
        self._sums = np.append(np.uint64(0), np.cumsum(words.hashes() * powers))
        self._inverses = np.cumprod(
            np.full(num_words, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hash of each span, which depends on its words and not on its position."""
        return splitmix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[starts]
        )

"""An Elias-Fano encoded trie of one shard's n-grams (Pibiri and Venturini, 2017).

Each level stores monotone pointers to each parent's first child, plus the children's word ids
offset by the last value stored for the previous parent. Each level is therefore one increasing
sequence, and a child is found by successor search. The trie is serialized as a single binary image
whose arrays are read in place, so a memory-mapped file is never parsed or copied.
"""

from collections.abc import Sequence

import numpy as np

from lanecast.llm.arrays import lengths_to_offsets, run_ids_from_starts, run_starts
from lanecast.llm.succinct import BitVector, EliasFano

# Probabilities are quantized to one byte. Resolution is highest near 1; the last code means zero.
_STEPS_PER_ROOT = 64
PROBABILITIES = np.append(10 ** -((np.arange(255) / _STEPS_PER_ROOT) ** 2), 0)
_CERTAIN, _IMPOSSIBLE = 0, 255
# Lookup batch size, chosen so that a search fits in the CPU cache.
_GRAMS_PER_SEARCH = 16_384


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to the nearest index into ``PROBABILITIES``."""
    steps = np.rint(_STEPS_PER_ROOT * np.sqrt(np.abs(np.log10(probabilities))))
    return np.minimum(steps, _IMPOSSIBLE - 1).astype(np.uint8)


def build_trie_image(
    ngrams: Sequence[np.ndarray], probabilities: np.ndarray, backoffs: np.ndarray
) -> bytes:
    """Serialize a trie of sorted, distinct n-grams, given as one column of positive ids per level.

    ``probabilities`` holds each n-gram's discounted probability, and ``backoffs`` holds each
    context's backoff weight.
    """
    arrays = [quantize(probabilities), quantize(backoffs)]
    parents = np.zeros(len(probabilities), np.int64)
    for column in ngrams if len(probabilities) else ():
        is_new_node = (np.diff(parents, prepend=-1) != 0) | (
            np.diff(column, prepend=0) != 0
        )
        word_ids = column[is_new_node]
        pointers = np.append(run_starts(parents[is_new_node]), len(word_ids))
        bases = lengths_to_offsets(word_ids[pointers[1:] - 1])[:-1]
        for values in (
            pointers,
            np.append(0, word_ids + np.repeat(bases, np.diff(pointers))),
        ):
            encoded = EliasFano.encode(values)
            width = np.array([encoded.low_width], np.uint8)
            arrays += [
                width,
                encoded.lows,
                encoded.highs.words,
                encoded.highs.ones_before,
            ]
        parents = np.cumsum(is_new_node)
    header = np.array([len(arrays), *(array.nbytes for array in arrays)], "<i8")
    return b"".join(
        array.tobytes() + bytes(-array.nbytes % 8) for array in [header, *arrays]
    )


class NgramTrie:
    """A read-only view of :func:`build_trie_image` output, in a memory-mapped file or any buffer.

    If no image is given, the trie is empty.
    """

    def __init__(self, image=None):
        data = np.frombuffer(
            image or build_trie_image([], np.ones(0), np.ones(0)), np.uint8
        )
        num_arrays = int(data[:8].view("<i8")[0])
        sizes = data[8 : 8 + 8 * num_arrays].view("<i8")
        starts = 8 + 8 * num_arrays + lengths_to_offsets(sizes + -sizes % 8)[:-1]
        arrays = [
            data[start : start + size]
            for start, size in zip(starts, sizes, strict=True)
        ]
        self._shares, self._weights = arrays[:2]
        sequences = []
        for i in range(2, num_arrays, 4):
            width, lows, words, ones_before = arrays[i : i + 4]
            highs = BitVector(words.view("<u8"), ones_before.view("<i4"))
            sequences.append(EliasFano(int(width[0]), lows, highs))
        self._levels = list(zip(sequences[::2], sequences[1::2], strict=True))

    def lookup(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the quantized probability and context backoff weight of each n-gram.

        Unseen n-grams get the code for probability 0, and unseen contexts the code for weight 1.
        Sorted input is fastest because prefixes are shared and each level is read sequentially.
        """
        codes = np.tile(
            np.array([_IMPOSSIBLE, _CERTAIN], np.uint8), (len(ngrams[0]), 1)
        )
        for start in range(0, len(codes) if self._levels else 0, _GRAMS_PER_SEARCH):
            batch = slice(start, start + _GRAMS_PER_SEARCH)
            self._search([column[batch] for column in ngrams], codes[batch])
        return codes

    def _search(self, ngrams: Sequence[np.ndarray], codes: np.ndarray) -> None:
        rows = np.arange(len(codes))
        nodes = np.zeros(len(codes), np.int64)
        for depth, column in enumerate(ngrams):
            if depth == len(ngrams) - 1:
                codes[rows, 1] = self._weights[nodes]
            word_ids = column[rows]
            starts = run_starts(nodes, word_ids)
            nodes = self._children(depth, nodes[starts], word_ids[starts])[
                run_ids_from_starts(starts, len(word_ids))
            ]
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
        codes[rows, 0] = self._shares[nodes]

    def _children(
        self, depth: int, parents: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the index of each parent's child with the given word id, or -1 if not found."""
        pointers, children = self._levels[depth]
        starts, ends = pointers[np.stack([parents, parents + 1])]
        positions, is_exact = children.successor(children[starts] + word_ids)
        return np.where(
            is_exact & (starts < positions) & (positions <= ends), positions - 1, -1
        )

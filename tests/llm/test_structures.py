"""The numpy helpers that tasks use, each against the obvious way to get the same answer."""

import bisect
import heapq

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanecast.llm.arrays import lengths_to_offsets
from lanecast.llm.fm_index import FmIndex
from lanecast.llm.ngram_trie import PROBABILITIES, NgramTrie, build_trie_image, quantize
from lanecast.llm.succinct import (
    BitVector,
    EliasFano,
    HuffmanWaveletTree,
    huffman_lengths,
)
from lanecast.llm.token_blocks import distinct_rows, pack, unpack
from lanecast.llm.words import RollingHasher, Words
from tests.llm.corpus import words_of

property_test_settings = settings(max_examples=200)
passages_strategy = st.lists(
    st.lists(st.integers(1, 3), max_size=30), min_size=1, max_size=6
)


def flatten_with_offsets(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([x for row in rows for x in row], np.int64), lengths_to_offsets(
        list(map(len, rows))
    )


@property_test_settings
@given(st.lists(st.text("aAé \n\x1c\x00", max_size=60)), st.booleans())
def test_words_and_their_hashes(texts, fold_case):
    words = Words.split(pa.array(["sliced off", *texts])[1:], fold_case)
    expected = [word for text in texts for word in words_of(text, fold_case)]
    assert [word.decode() for word in words.spellings().to_pylist()] == expected
    assert list(words.counts) == [len(words_of(text)) for text in texts]
    firsts, _ = words.windows(2)
    runs = [tuple(expected[i : i + 2]) for i in firsts]
    hashes = RollingHasher(words)(firsts, 2)
    assert (
        len(set(runs)) == len(set(hashes)) == len(set(zip(runs, hashes, strict=True)))
    )


def test_every_byte_of_a_word_changes_its_hash():
    texts = [
        "a" * before + "b" + "a" * after for before in range(45) for after in range(45)
    ]
    assert len(set(Words.split(pa.array(texts)).hashes())) == len(texts)


@property_test_settings
@given(st.lists(st.booleans(), max_size=300))
def test_rank_and_select(bits):
    bits = np.array(bits, bool)
    vector = BitVector.pack(bits)
    assert list(vector.rank(np.arange(len(bits) + 1))) == list(lengths_to_offsets(bits))
    for bit in (0, 1):
        places = np.flatnonzero(bits == bit)
        assert list(vector.select(bit, np.arange(len(places)))) == list(places)


@property_test_settings
@given(st.lists(st.integers(1, 5) | st.integers(1, 10**9), min_size=2))
def test_code_lengths_are_those_of_a_shortest_prefix_code(counts):
    heap, shortest = sorted(counts), 0
    while len(heap) > 1:
        heapq.heappush(heap, merged := heapq.heappop(heap) + heapq.heappop(heap))
        shortest += merged
    lengths = huffman_lengths(np.array(counts))
    assert lengths @ np.array(counts) == shortest
    assert (0.5**lengths).sum() == 1


@property_test_settings
@given(st.lists(st.integers(0, 2) | st.integers(0, 40), min_size=1, max_size=200))
def test_a_rank_tree_counts_every_symbol_before_every_place(values):
    symbols, places = np.indices((42, len(values) + 1)).reshape(2, -1)
    before = np.arange(len(values)) < places[:, None]
    expected = (np.array(values) < symbols[:, None] + before).sum(axis=1)
    assert np.array_equal(
        HuffmanWaveletTree(np.array(values), 41).sorted_place(symbols, places), expected
    )


def test_a_rank_tree_is_as_small_as_the_entropy_of_its_values():
    values = np.random.default_rng(0).zipf(1.3, 200_000) % 2**16
    shares = np.unique_counts(values).counts / len(values)
    entropy = -(shares * np.log2(shares)).sum()
    assert (
        HuffmanWaveletTree(values, 2**16 - 1).coded_bits / len(values)
        < entropy + 0.1
        < 8
    )


@property_test_settings
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**50), min_size=1))
def test_elias_fano_access_and_successor(values):
    values = sorted(values)
    coded = EliasFano.encode(np.array(values))
    assert list(coded[np.arange(len(values))]) == values
    asked = [0, 2**55, *values, *(value + 1 for value in values)]
    places, exact = coded.successor(np.array(asked))
    assert list(places) == [bisect.bisect_left(values, value) for value in asked]
    assert list(exact) == [value in values for value in asked]


@property_test_settings
@given(passages_strategy, passages_strategy, st.randoms())
def test_matching_statistics(indexed, queries, rng):
    limits = [rng.randint(0, len(indexed)) for _ in queries]
    expected = []
    for query, limit in zip(queries, limits, strict=True):
        for start in range(len(query)):
            matches = [
                (end - start, -number)
                for end in range(start + 1, len(query) + 1)
                for number in range(limit)
                if bytes(query[start:end]) in bytes(indexed[number])
            ]
            expected.append(max(matches, default=(0, 0)))
    index = FmIndex(*flatten_with_offsets(indexed), alphabet=3)
    lengths, sources = index.matching_statistics(
        *flatten_with_offsets(queries), np.array(limits)
    )
    assert list(zip(lengths, -sources, strict=True)) == expected


@pytest.mark.parametrize("order", [2, 3, 4])
def test_a_trie_finds_exactly_its_ngrams_and_contexts(order):
    rng = np.random.default_rng(order)
    grams, _ = distinct_rows(list(rng.integers(1, 9, (order, 12**order // 20))))
    shares = dict(
        zip(zip(*grams, strict=True), rng.uniform(1e-9, 1, len(grams[0])), strict=True)
    )
    weights = {gram[:-1]: rng.uniform(0.1, 1) for gram in shares}
    trie = NgramTrie(
        build_trie_image(grams, *(np.array([*x.values()]) for x in (shares, weights)))
    )
    asked = rng.integers(0, 11, (order, 5000))
    for gram, codes in zip(map(tuple, asked.T), trie.lookup(asked), strict=True):
        expected = [shares.get(gram, 0), weights.get(gram[:-1], 1)]
        assert PROBABILITIES[codes] == pytest.approx(expected, rel=0.12)


def test_a_trie_is_far_smaller_than_its_ngrams():
    grams, _ = distinct_rows(
        list(np.random.default_rng(0).zipf(1.3, (3, 200_000)) % 10**5 + 1)
    )
    shares, weights = (
        np.full(len(x[0]), 0.5) for x in (grams, distinct_rows(grams[:2])[0])
    )
    assert len(build_trie_image(grams, shares, weights)) < 5 * len(shares)


def test_quantising_is_close_and_never_gives_zero():
    chances = np.logspace(-6, 0, 1000)
    assert PROBABILITIES[quantize(chances)] == pytest.approx(chances, rel=0.1)
    assert PROBABILITIES[quantize(np.array([1e-300]))] > 0


@property_test_settings
@given(st.lists(st.tuples(*[st.integers(0, 3) | st.integers(0, 2**40)] * 3)))
def test_rows_are_packed_and_made_distinct_without_loss(rows):
    columns = list(np.array(rows, np.int64).reshape(-1, 3).T)
    assert np.array_equal(unpack(pack(columns)), columns)
    distinct, places = distinct_rows(columns)
    in_order = list(zip(*distinct, strict=True))
    assert in_order == sorted(set(rows))
    assert [in_order[place] for place in places] == rows

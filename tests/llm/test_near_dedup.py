"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lanecast.llm import queries
from lanecast.llm.graph import label_connected_components
from lanecast.llm.minhash import Similarity
from lanecast.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.builders import LARGE_TABLE_CONF, create_df, session_settings
from tests.comparison import assert_rows_equal
from tests.llm import corpus
from tests.llm.corpus import documents, replace_random_words, generate_text


def find_duplicate_groups_brute_force(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple(corpus.words_of(text, fold_case=True))
        shingles[doc_id] = {
            " ".join(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    )
    component_ids = corpus.find_connected_components(shingles, edges)
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    ]


@pytest.mark.parametrize("block_size", [512, 8])
def test_duplicates_chains_and_near_misses_match_brute_force(spark, block_size):
    rng = random.Random(5)
    texts, original, chain_text = (
        corpus.EDGE_CASE_TEXTS * 2,
        generate_text(rng, 200),
        generate_text(rng, 200),
    )
    texts += ["A b", "a\nB", "a b c", "É", "é", *[original.upper()] * 40]
    texts += [
        replace_random_words(rng, original, rng.randrange(1, 7)) for _ in range(60)
    ]
    texts += [chain_text := replace_random_words(rng, chain_text, 3) for _ in range(30)]
    texts += [
        long_text := generate_text(rng, 50_000),
        replace_random_words(rng, long_text, 100),
        long_text[: len(long_text) // 2],
    ]
    rng.shuffle(texts)
    with session_settings(spark, LARGE_TABLE_CONF):
        result_df = find_near_duplicates(
            documents(spark, texts), Similarity(0.85), block_size
        )
        assert_rows_equal(
            result_df, find_duplicate_groups_brute_force(dict(enumerate(texts)), 85)
        )


def test_sample_dataset_matches_brute_force(spark, sample_dir, sample_texts):
    expected = find_duplicate_groups_brute_force(sample_texts, 85)
    assert_rows_equal(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    df = documents(
        spark,
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 100),
            make_text("b", 84),
        ],
    )
    result_df = find_near_duplicates(df, Similarity(0.85)).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(result_df, [(0, 0), (1, 0), (2, 2), (3, 3)])


def test_deduplication_preserves_columns_and_null_id_rows(spark):
    texts = ["a"] * 5 + [None, None]
    doc_ids = [None, 1, 1, 2, 2, 3, 4]
    deduplicated_df = drop_near_duplicates(
        corpus.add_conflicting_columns(documents(spark, texts, doc_ids), "kept")
    )
    corpus.assert_conflicting_columns_unchanged(deduplicated_df)
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(None,), (1,), (1,), (3,), (4,)]
    )


@pytest.mark.parametrize(
    ("shared", "lowest", "highest"), [(80, 0.99, 1), (50, 0, 0.01)]
)
def test_bayesian_filter_keeps_true_matches_and_prunes_false_positives(
    shared, lowest, highest
):
    similarity = Similarity(0.8, shingle_words=1, miss_probability=0.01)
    texts = [
        " ".join(f"{p}.{n}" for n in range(k))
        for p in range(500)
        for k in (100, shared)
    ]
    signatures = similarity.signatures(similarity.shingle_sets(pa.array(texts)))
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        shared / 100, abs=0.01
    )
    retained_counts = [
        len(similarity.survivors(signatures, n, np.array([n + 1])))
        for n in range(0, 1000, 2)
    ]
    assert lowest <= np.mean(retained_counts) <= highest


@pytest.mark.parametrize("task_links", [10**6, 40])
def test_connected_components_of_path_and_star_graphs(spark, task_links):
    edges = (
        [(n + 1, n) for n in range(-50, 150)]
        + [(999, n) for n in range(500, 600)]
        + [(7, 7)]
    )
    expected = corpus.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = label_connected_components(
        create_df(spark, edges, "a long, b long"), task_links
    )
    assert_rows_equal(result_df, list(expected.items()))

"""Tests for embedding deduplication against brute-force, double-precision cosine similarity."""

import numpy as np
import pytest

from lanecast.llm.embedding_dedup import QuantizedBlock, find_similar_vectors
from tests.builders import LARGE_TABLE_CONF, create_df, session_settings
from tests.comparison import assert_rows_equal
from tests.llm import corpus


def compute_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dimensions", [1, 3, 64, 1500])
def test_cosine_upper_bound_is_valid_and_tight(dimensions):
    vectors = np.random.default_rng(6).standard_t(3, (300, dimensions))
    block = QuantizedBlock.quantize(np.arange(300), np.ones(300), vectors)
    slack = np.vstack(
        [bounds for _, bounds in block.upper_bounds(block)]
    ) - compute_cosine_similarities(vectors)
    assert block.codes.dtype == np.int8
    assert slack.min() >= 0
    assert slack.mean() < 0.06


@pytest.mark.parametrize(("block_rows", "wave_size"), [(4096, 16), (50, 16), (2, 20)])
def test_clusters_near_threshold_match_brute_force(spark, block_rows, wave_size):
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(12, 16))[rng.zipf(2, 300) % 12]
    vectors = (centroids + rng.normal(0, 0.18, centroids.shape)).astype(np.float32)
    vectors, labels = (
        np.vstack([vectors, vectors[:60], 2 * vectors[:20]]),
        rng.zipf(2, 380) % 2,
    )
    adjacency = (
        (compute_cosine_similarities(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(380, dtype=bool)
    )
    component_ids = corpus.find_connected_components(range(380), np.argwhere(adjacency))
    rows = [(n, vectors[n].tolist(), int(labels[n])) for n in range(380)]
    df = create_df(spark, rows, "vec_id long, embedding array<float>, label int")
    expected = [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in range(380)
    ]
    with session_settings(spark, LARGE_TABLE_CONF):
        assert_rows_equal(
            find_similar_vectors(df, 0.98, block_rows, wave_size), expected
        )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    expected = [(n, 0, n, True) for n, _, _ in rows] + [(None, 0, None, True)]
    rows += [
        (None, [1.0, 1.0], 1),
        (30, [1e300, 1e300], 1),
        *[(31, [1e-310, 1e-310], 1)] * 2,
    ]
    expected += [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    df = create_df(spark, rows, "vec_id long, embedding array<double>, label int")
    assert_rows_equal(
        find_similar_vectors(corpus.add_conflicting_columns(df, "n_links", "copies")),
        expected,
    )

"""Tests for the GRU network and language identification."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from lanecast.llm import queries
from lanecast.llm.gru import PADDING, ByteNetwork
from lanecast.llm.language_id import (
    fit_identifier,
    identify_languages,
    load_identifier,
    save_identifier,
)
from tests.builders import create_df
from tests.comparison import assert_rows_equal
from tests.llm import corpus

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Training data for two synthetic languages.
TRAINING_ROWS = [(1, "kala kila " * 30, "ka"), (2, "mömu nömu " * 30, "mo")]
TRAINING_ROWS += [
    (3, None, "xx"),
    (4, "123", "yy"),
    (5, "kala", None),
    (None, "kala", "ka"),
]


@pytest.fixture
def network():
    float32_network = ByteNetwork.random(
        hidden=3, labels=2, generator=np.random.default_rng(0)
    )
    return ByteNetwork(
        *(weight.astype(np.float64) for weight in float32_network.weights)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_identifier(create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), steps=30)


def test_backpropagation_matches_finite_differences(network):
    segments = np.array([[1, 2], [0, 1], [2, 2], [1, PADDING]])
    labels = np.array([0, 1])

    def compute_loss() -> float:
        return -np.log(
            network.label(segments)[:, labels, [0, 1]][segments != PADDING]
        ).mean()

    for weight, gradient in zip(
        network.weights, network.gradients(segments, labels), strict=True
    ):
        delta = np.random.default_rng(1).normal(0, 1e-6, weight.shape)
        loss_before = compute_loss()
        weight += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_network_is_bidirectional_and_ignores_padding(network):
    def predict_middle(*symbols):
        return network.label(np.array(symbols)[:, None])[1, 0, 0]

    assert predict_middle(1, 2, 3) == predict_middle(1, 2, 3, PADDING, PADDING)
    assert (
        len({predict_middle(1, 2, 3), predict_middle(9, 2, 3), predict_middle(1, 2, 9)})
        == 3
    )


def test_held_out_accuracy(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.predicted_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_id = next(n for n in range(99) if zlib.crc32(b"%d" % n) % 4 == 2)
    df = create_df(
        spark, [(1, "kala", "ka"), (held_out_id, "mömu", "mo")], LABELLED_SCHEMA
    )
    df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.predicted_languages(spark, tmp_path).select("lang_pred"), [("ka",)] * 2
    )


def test_probabilities_are_pooled_over_full_text(identifier):
    (probabilities,) = identifier.probabilities(
        pa.array(["kala kila " * 12_000 + "mömu nömu " * 30_000])
    )
    assert identifier.languages == ["ka", "mo"]
    assert probabilities == pytest.approx([0.25, 0.75], abs=0.02)


def test_handles_non_alphabetic_text_duplicates_and_conflicting_columns(
    spark, identifier
):
    texts = [None, "", " \n", "12 + 3 🚧", "KALA KILA", "mömu", "mömu"]
    df = corpus.add_conflicting_columns(
        corpus.documents(spark, texts, [None] * 7), "score", "lang"
    )
    result_df = identify_languages(df, identifier)
    corpus.assert_conflicting_columns_unchanged(result_df)
    expected = [("und", False)] * 4 + [("ka", True), ("mo", True), ("mo", True)]
    assert_rows_equal(result_df.selectExpr("lang_pred", "score > 0"), expected)


def test_training_is_independent_of_partitioning(spark):
    df = spark.range(200).selectExpr(
        "id doc_id", "sha(string(id)) text", "string(id % 2) lang"
    )
    first, second = (
        fit_identifier(df.repartition(n), 10, steps=2).network for n in (1, 7)
    )
    assert np.array_equal(first.inputs, second.inputs)


def test_rejects_high_cardinality_label_column(spark):
    df = spark.range(1000).selectExpr("id doc_id", "string(id) lang", "'a' text")
    with pytest.raises(ValueError, match="different values"):
        fit_identifier(df)


def test_saved_identifier_round_trips_and_is_not_overwritten(
    spark, identifier, tmp_path
):
    save_identifier(spark, identifier, model_dir := str(tmp_path / "model"))
    loaded = load_identifier(spark, model_dir)
    texts = pa.array(["kala nömu " * 40, "mömu"])
    assert loaded.languages == identifier.languages
    assert np.array_equal(loaded.probabilities(texts), identifier.probabilities(texts))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_identifier(spark, identifier, model_dir)


def test_identifier_fitted_on_empty_input_round_trips(spark, tmp_path):
    untrained = fit_identifier(create_df(spark, [], LABELLED_SCHEMA))
    save_identifier(spark, untrained, model_dir := str(tmp_path / "model"))
    assert load_identifier(spark, model_dir) == untrained

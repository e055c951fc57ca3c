"""Tests for document quality filtering. All low-quality text is synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanecast.llm.quality import (
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
    load_references,
    save_references,
)
from lanecast.llm.queries import read_table
from tests.comparison import assert_rows_equal
from tests.llm import corpus


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def references(sample):
    return fit_references(sample)


def test_jensen_shannon_distance_matches_known_values():
    counts = np.array([[3, 3, 0], [0, 0, 9], [1, 0, 0]])
    distances = jensen_shannon_distance(counts, np.array([1, 1, 0]))
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_references_are_per_language_and_independent_of_partitioning(
    sample, references
):
    top_words = {reference.language: reference.words[0] for reference in references}
    assert top_words == {"de": b"der", "en": b"the", "es": b"de", "fr": b"de"}
    for expected, actual in zip(
        references, fit_references(sample.repartition(5)), strict=True
    ):
        assert (expected.words, list(expected.word_counts)) == (
            actual.words,
            list(actual.word_counts),
        )


def test_divergence_rejects_low_quality_text_missed_by_base_rules(
    spark, sample_dir, sample, references
):
    evaluated_df = evaluate_quality(sample, references).filter("NOT base_failed")
    labeled_df = evaluated_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.2
    assert (
        evaluated_df.filter("kept AND n_words > 100 AND nearest_lang != lang").count()
        <= 3
    )


def test_rejection_reasons_and_minimum_length_thresholds(spark, references):
    rare_words = [
        a + b + c for a in "the ha on".split() for b in "tnhrsd" for c in "aeiontrhsl"
    ]
    cases = [
        (" ".join(str(n * 7919) for n in range(200)), "unusual characters", True, True),
        (
            " ".join(f"{word} {word}n" for word in rare_words),
            "unusual words",
            True,
            True,
        ),
        (" ".join(rare_words[:40]), None, True, False),
        (" ".join(map(str, range(20))), None, False, False),
        ("again " * 300, "repetitive", True, True),
        (None, "too short", False, False),
    ]
    evaluated_df = evaluate_quality(
        corpus.documents(spark, [case[0] for case in cases]), references
    )
    has_distance_cols = [F.isnotnull("char_distance"), F.isnotnull("word_distance")]
    assert_rows_equal(evaluated_df.select("text", "reason", *has_distance_cols), cases)


def test_falls_back_to_base_rules_without_references(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, " ".join(map(str, range(200)))] * 2
    docs_df = corpus.documents(spark, texts, [None] * len(texts))
    docs_df = corpus.add_conflicting_columns(docs_df, "kept").withColumn(
        "lang", F.lit(None).cast("string")
    )
    evaluated_df = evaluate_quality(docs_df, fit_references(docs_df))
    corpus.assert_conflicting_columns_unchanged(evaluated_df)
    verdict_counts_df = evaluated_df.groupBy("kept", "base_failed").count()
    assert_rows_equal(verdict_counts_df, [(False, True, 14), (True, False, 2)])


@pytest.mark.parametrize("languages", [4, 0])
def test_reloaded_references_produce_identical_results(
    spark, sample, references, tmp_path, languages
):
    save_references(spark, references[:languages], path := str(tmp_path / "references"))
    evaluated_df = evaluate_quality(sample, load_references(spark, path))
    assert (
        evaluated_df.collect()
        == evaluate_quality(sample, references[:languages]).collect()
    )

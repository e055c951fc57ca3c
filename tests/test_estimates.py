"""Tests for ML models and approximate aggregations against holdout labels and exact results."""

import logging
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lanecast import schemas
from lanecast.models import duration, text
from lanecast.models.risk_weights import fit_risk_weights
from lanecast.operators.descriptions import estimate_distinct_descriptions
from lanecast.operators.durations import QUANTILES, approximate_road_quantiles
from lanecast.operators.incidents import enrich_incidents, parse_incident_times
from lanecast.operators.risk import SCORE_TERMS
from lanecast.plans import analysis, learning, reports
from lanecast.plans.analysis_sql import HOURLY_OUTCOMES_SQL
from lanecast.plans.dataset import Dataset
from lanecast.plans.history_sql import (
    CATEGORY,
    DESCRIBED_INCIDENTS_SQL,
    ROAD_PRIORS_SQL,
)
from lanecast.rules import CATEGORIES
from tests.builders import create_df, make_incident
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)

DESCRIPTION_COUNTS_SQL = """
SELECT description, count(*) AS n FROM incidents WHERE description IS NOT NULL GROUP BY ALL"""


def compute_holdout_accuracy(
    data_dir, predictions, label_col, prediction_col, filter_sql="true"
) -> float:
    predicted = dict(
        collect_sorted_rows(predictions.select("description", prediction_col))
    )
    sql = f"SELECT description, {label_col} FROM description_labels WHERE holdout AND {filter_sql}"
    return np.mean(
        [
            predicted[text] == label
            for text, label in collect_sorted_rows(run_sql(data_dir, sql))
        ]
    )


def test_category_model_is_accurate_on_holdout_labels(spark, sample_dir, caplog):
    with caplog.at_level(logging.INFO, "lanecast"):
        result = learning.category_model(spark, sample_dir)
    accuracy = compute_holdout_accuracy(
        sample_dir, result, "category", "incident_category"
    )
    assert accuracy >= 0.85
    assert f"Holdout accuracy for category: {accuracy}" in caplog.text
    labelled_df = result.filter(F.col("incident_category").isin(*CATEGORIES))
    assert_matches_sql(
        labelled_df.select("description", "n"), sample_dir, DESCRIPTION_COUNTS_SQL
    )


def test_field_model_is_accurate_on_holdout_labels(spark, sample_dir):
    result = learning.field_model(spark, sample_dir)
    emergency_col = "involves_emergency_vehicles"
    assert compute_holdout_accuracy(sample_dir, result, "severity", "severity") >= 0.88
    not_null_sql = f"{emergency_col} IS NOT NULL"
    assert (
        compute_holdout_accuracy(
            sample_dir, result, emergency_col, emergency_col, not_null_sql
        )
        >= 0.88
    )
    labelled_df = result.filter(not_null_sql).select("description", "n")
    assert_matches_sql(labelled_df, sample_dir, DESCRIPTION_COUNTS_SQL)


def test_scorecard_compares_model_and_rule_accuracy(spark, sample_dir):
    sql = f"""
        SELECT count(*), avg((category = {CATEGORY})::INT), count(involves_emergency_vehicles)
        FROM description_labels WHERE holdout"""
    ((label_count, rule_accuracy, emergency_label_count),) = collect_sorted_rows(
        run_sql(sample_dir, sql)
    )
    scorecard = {
        row.target: row
        for row in learning.text_model_scorecard(spark, sample_dir).collect()
    }
    assert (scorecard["category"].labels, scorecard["severity"].labels) == (
        label_count,
        label_count,
    )
    assert scorecard["involves_emergency_vehicles"].labels == emergency_label_count
    assert scorecard["category"].rule_accuracy == pytest.approx(rule_accuracy)
    assert all(row.model_accuracy > row.rule_accuracy for row in scorecard.values())


def test_saved_classifiers_enrich_incidents_missed_by_keywords(
    spark, sample_dir, tmp_path
):
    labels_df = Dataset(spark, sample_dir).read("description_labels")
    for classifier in text.train_and_report(labels_df, text.TARGETS):
        classifier.save(str(tmp_path))
    loaded_classifiers = [
        text.TextClassifier.load(str(tmp_path), target) for target in text.TARGETS
    ]

    description = "Serious car struck guardrail on T-48 northbound. Ambulance en route"
    parsed_df = parse_incident_times(
        create_df(spark, [make_incident(description=description)], schemas.INCIDENTS)
    )
    row = enrich_incidents(
        parsed_df, text.make_classifier_enricher(loaded_classifiers)
    ).first()
    assert row.incident_category == "Collision"
    assert tuple(row.extracted_fields) == ("T-48", "NORTHBOUND", "MAJOR", "true")


def test_training_excludes_holdout_and_null_labels(spark):
    labels = [(0, "ladder", "Debris", "MINOR", True, False)] * 3
    labels += [(0, "ladder", "Debris", "MINOR", None, False)] * 30
    labels += [(0, "ladder", "Roadwork", None, False, True)] * 300
    labels_df = create_df(spark, labels, schemas.LABELS)
    classifiers = text.train_and_report(labels_df, text.TARGETS)
    descriptions_df = create_df(
        spark, [("ladder",), ("",), (None,)], "description string"
    )
    expected = [
        (description, "Debris", "MINOR", True) for description in ("ladder", "", None)
    ]
    assert_rows_equal(text.predict(descriptions_df, classifiers), expected)


@pytest.mark.parametrize("query", [learning.field_model, learning.duration_model])
def test_models_run_in_session_with_observed_metrics(spark, awkward_dir, query):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    assert query(session, awkward_dir).collect()


def test_duration_model_beats_median_baseline_on_test_split(spark, sample_dir, caplog):
    split_sql = f"FROM ({DESCRIBED_INCIDENTS_SQL}) WHERE duration_min >= 0 AND day(start_time) % 5"
    with caplog.at_level(logging.INFO, "lanecast"):
        result = learning.duration_model(spark, sample_dir)
    expected_sql = f"SELECT incident_id, start_time, incident_category, duration_min {split_sql} = 0"
    assert_matches_sql(result.drop("predicted_min"), sample_dir, expected_sql)

    actual, predicted = np.array(
        collect_sorted_rows(result.select("duration_min", "predicted_min"))
    ).T
    ((median,),) = collect_sorted_rows(
        run_sql(sample_dir, f"SELECT median(duration_min) {split_sql} <> 0")
    )
    errors = [
        np.abs(np.log1p(estimate) - np.log1p(actual)).mean()
        for estimate in (predicted, median)
    ]
    assert np.isfinite(predicted).all()
    assert predicted.min() >= 0
    assert errors[0] <= 0.9 * errors[1]
    assert caplog.records[-1].args[1:] == pytest.approx(errors)


def test_duration_predictions_have_no_target_leakage(spark, awkward_dir):
    train_df, test_df = duration.split_by_day(Dataset(spark, awkward_dir).enriched())
    model = duration.train(train_df)
    without_target = duration.predict(test_df.drop("end_time", "duration_min"), model)
    with_target = duration.predict(test_df, model)
    assert collect_sorted_rows(
        without_target.select("predicted_min")
    ) == collect_sorted_rows(with_target.select("predicted_min"))


def test_risk_weights_match_fit_on_unaggregated_observations(spark, sample_dir):
    observations_df = spark.createDataFrame(run_sql(sample_dir, HOURLY_OUTCOMES_SQL))
    assembler = VectorAssembler(inputCols=list(SCORE_TERMS), outputCol="features")
    train_df = assembler.transform(
        observations_df.withColumn("label", F.col("hit").cast("double"))
    )
    model = GeneralizedLinearRegression(family="binomial", tol=1e-10).fit(train_df)

    weights = learning.risk_weight_fit(spark, sample_dir).collect()
    assert [row.term for row in weights] == ["intercept", *SCORE_TERMS]
    expected = [model.intercept, *model.coefficients]
    assert [row.coefficient for row in weights] == pytest.approx(expected, rel=1e-9)
    assert {row.observations for row in weights} == {observations_df.count()}


def test_risk_weights_stay_finite_when_no_unique_fit_exists(spark):
    schema = ", ".join(f"{term} int" for term in SCORE_TERMS) + ", hit boolean"
    separable_df = create_df(spark, [(0, 10, 0, False), (40, 10, 0, True)], schema)
    assert all(
        math.isfinite(row.coefficient)
        for row in fit_risk_weights(separable_df).collect()
    )


def assert_within_rank_error(estimates, durations):
    for estimate, quantile in zip(estimates, QUANTILES.values(), strict=True):
        assert estimate in durations
        assert sum(value < estimate for value in durations) <= (quantile + 0.01) * len(
            durations
        )
        assert sum(value <= estimate for value in durations) >= (quantile - 0.01) * len(
            durations
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_quantiles_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT road, list(duration_min) FROM ({DESCRIBED_INCIDENTS_SQL})
        WHERE duration_min IS NOT NULL AND road IN (SELECT road FROM ({ROAD_PRIORS_SQL}))
        GROUP BY road"""
    durations = dict(collect_sorted_rows(run_sql(data_dir, sql)))
    actual = collect_sorted_rows(analysis.approx_duration_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        road: len(values) for road, values in durations.items()
    }
    for road, _, *estimates in actual:
        assert_within_rank_error(estimates, durations[road])


def test_sketches_stay_accurate_when_many_partitions_are_merged(spark):
    num_rows = 120_000
    incidents_df = spark.range(0, num_rows, 1, 24).selectExpr(
        "'T-48' AS road_inc",
        f"double(id * 7919 % {num_rows}) AS duration_min",
        "string(id div 2) AS description",
        "timestamp(NULL) AS start_time",
    )
    assert_within_rank_error(
        approximate_road_quantiles(incidents_df).first()[2:], range(num_rows)
    )
    for _, _, estimate in estimate_distinct_descriptions(incidents_df).collect():
        assert estimate == pytest.approx(num_rows / 2, rel=0.05)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_descriptions_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT description)
        FROM (
            SELECT description, coalesce(strftime(start_time, '%Y-%m'), 'unknown') AS month
            FROM ({DESCRIBED_INCIDENTS_SQL})
        )
        GROUP BY ROLLUP (month)"""
    expected = [
        (period, n, pytest.approx(distinct_count, rel=0.05, abs=2))
        for period, n, distinct_count in collect_sorted_rows(run_sql(data_dir, sql))
    ]
    assert (
        collect_sorted_rows(analysis.approx_distinct_descriptions(spark, data_dir))
        == expected
    )


def test_preview_returns_five_source_rows(spark, awkward_dir):
    sql = f"SELECT incident_category, description FROM ({DESCRIBED_INCIDENTS_SQL})"
    preview_counts = Counter(
        collect_sorted_rows(reports.incident_preview(spark, awkward_dir))
    )
    assert preview_counts.total() == 5
    assert preview_counts <= Counter(collect_sorted_rows(run_sql(awkward_dir, sql)))

"""Queries that train models on the input tables and run inference."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast import tables
from lanecast.jobs import history
from lanecast.models import duration, text
from lanecast.models.risk_weights import fit_risk_weights
from lanecast.operators.incidents import flatten_extracted_fields, parse_incident_times
from lanecast.operators.skew import lookup
from lanecast.plans.dataset import Dataset
from lanecast.sources.storage import materialize, create_scratch_folder
from lanecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a six-category classifier on labelled descriptions and apply it to the full history."""
    data = Dataset(spark, data_dir)
    classifiers = text.train_and_report(
        data.read("description_labels"), [text.CATEGORY]
    )
    return text.predict(data.descriptions(), classifiers, prefix="incident_")


def field_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train severity and emergency involvement classifiers and apply them to the full history."""
    data = Dataset(spark, data_dir)
    labels = data.read("description_labels")
    classifiers = text.train_and_report(labels, [text.SEVERITY, text.EMERGENCY])
    return text.predict(data.descriptions(), classifiers)


def saved_model_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save classifiers, enrich the history and exports with them, and store priors."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    model_dir = create_scratch_folder(spark)
    text.train_and_save(data.read("description_labels"), model_dir)
    typed = data.typed().unionByName(parse_incident_times(data.exports()))
    history.store_enriched(warehouse, typed, text.load_classifier_enricher(model_dir))
    enriched = warehouse.table(tables.INCIDENTS_ENRICHED)
    history.store_priors(warehouse, enriched)
    incidents = flatten_extracted_fields(enriched).withColumn(
        "road", F.upper("road_inc")
    )
    return lookup(
        incidents, warehouse.table(tables.ROAD_PRIORS), ["road"], "left"
    ).select(
        "incident_id",
        "road_inc",
        "start_time",
        "duration_min",
        "description",
        "incident_category",
        "extracted_severity",
        "involves_emergency_vehicles",
        "incident_count",
        "observed_categories",
    )


def text_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout accuracy of the trained classifiers and offline rules for model selection."""
    labels = Dataset(spark, data_dir).read("description_labels")
    classifiers = text.train_and_report(labels, text.TARGETS)
    model_metrics = text.holdout_accuracy(labels, classifiers).toDF(
        "target", "labels", "model_accuracy"
    )
    rule_metrics = text.rule_accuracy(labels).toDF("target", "labels", "rule_accuracy")
    return model_metrics.join(rule_metrics, ["target", "labels"])


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out every fifth day, train on the rest and predict the held-out incident durations."""
    train_df, test_df = duration.split_by_day(Dataset(spark, data_dir).enriched())
    columns = [
        "incident_id",
        "start_time",
        "incident_category",
        "duration_min",
        "predicted_min",
    ]
    predictions = materialize(
        duration.predict(test_df, duration.train(train_df)).select(*columns)
    )
    log.info(
        "Mean log error over %d test rows: %s for the model, %s for the median",
        *duration.compare_with_median(predictions, train_df).first(),
    )
    return predictions


def risk_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each risk score component from observed incident outcomes."""
    return fit_risk_weights(Dataset(spark, data_dir).outcomes())

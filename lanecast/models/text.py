"""Text classifiers trained on hand-labelled descriptions, as an alternative to a hosted model."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.text import extracted_fields, keyword_category
from lanecast.models.features import with_features, words
from lanecast.operators.incidents import Enricher
from lanecast.rules import CATEGORIES, OTHER, SEVERITIES
from lanecast.session import run_concurrently
from lanecast.sources import storage

log = logging.getLogger(__name__)

_NUM_FEATURES = 2**14
# The L1 penalty selects the few informative words, and ignores place names and label noise.
_REG_PARAM = 0.01
_MAX_ITERATIONS = 20
_PREDICTION_PREFIX = "predicted_"
# Marker folder written instead of a model when there were no training labels.
_UNTRAINED = "untrained"


@dataclass(frozen=True)
class Target:
    """A label column and its classes. The first class is predicted if there is no training data.

    A null label is its own class if None is in ``values``, and is otherwise treated as missing.
    """

    column: str
    values: tuple

    def labelled(self, labels: DataFrame) -> DataFrame:
        """Return the rows with a known label, adding its class index as ``label``."""
        index_cases = [
            F.when(F.col(self.column).eqNullSafe(value), float(index))
            for index, value in enumerate(self.values)
        ]
        return labels.withColumn("label", F.coalesce(*index_cases)).filter(
            "label IS NOT NULL"
        )

    def value_at(self, index: Column) -> Column:
        """Map a predicted class index back to its label value."""
        return F.get(F.lit(list(self.values)), index.cast("int"))


CATEGORY = Target("category", (OTHER, *(name for name in CATEGORIES if name != OTHER)))
SEVERITY = Target("severity", (None, *SEVERITIES))
EMERGENCY = Target("involves_emergency_vehicles", (False, True))
TARGETS = (CATEGORY, SEVERITY, EMERGENCY)


@dataclass(frozen=True)
class TextClassifier:
    """Predicts one target from the words of a description."""

    target: Target
    model: LogisticRegressionModel | None

    def save(self, folder: str) -> None:
        """Save the fitted model to a new subfolder named after the target."""
        path = f"{folder}/{self.target.column}"
        if self.model is None:
            log.warning("There were no labels to learn %s from", self.target.column)
            storage.make_folder(SparkSession.active(), f"{path}/{_UNTRAINED}")
        else:
            self.model.save(path)

    @classmethod
    def load(cls, folder: str, target: Target) -> "TextClassifier":
        """Load the classifier that :meth:`save` wrote for a target."""
        if storage.exists(
            SparkSession.active(), f"{folder}/{target.column}/{_UNTRAINED}"
        ):
            return cls(target, None)
        return cls(target, LogisticRegressionModel.load(f"{folder}/{target.column}"))

    def apply(self, features_df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col`` to a DataFrame that already has ``features``."""
        if self.model is None:
            return features_df.withColumn(output_col, self.target.value_at(F.lit(0)))
        prediction = self.target.value_at(F.col("prediction")).alias(output_col)
        return self.model.transform(features_df).select(
            *features_df.columns, prediction
        )


def _featurize(df: DataFrame) -> DataFrame:
    return with_features(df, words("description"), _NUM_FEATURES)


def train(labels: DataFrame, target: Target) -> TextClassifier:
    """Fit a logistic regression on the labelled rows outside the holdout set.

    Duplicate (description, label) pairs become one weighted row, so repeated texts add no cost.
    """
    train_df = target.labelled(labels.filter(~F.col("holdout")))
    if train_df.isEmpty():
        return TextClassifier(target, None)
    weighted_df = train_df.groupBy("description", "label").agg(
        F.count("*").alias("weight")
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM,
        elasticNetParam=1.0,
        maxIter=_MAX_ITERATIONS,
    )
    model = estimator.fit(_featurize(weighted_df))
    # The training summary references the session, which Spark 4.1 cannot serialize to executors
    # once anything in the application has used an Observation.
    model._java_obj.setSummary(labels.sparkSession._jvm.scala.Option.empty())
    return TextClassifier(target, model.setRawPredictionCol("").setProbabilityCol(""))


def predict(
    df: DataFrame, classifiers: Sequence[TextClassifier], prefix: str = ""
) -> DataFrame:
    """Add each classifier's prediction for the description as ``<prefix><target column>``."""
    features_df = _featurize(df)
    for classifier in classifiers:
        features_df = classifier.apply(features_df, prefix + classifier.target.column)
    return features_df.drop("features")


def make_classifier_enricher(classifiers: Sequence[TextClassifier]) -> Enricher:
    """Build an enricher from classifiers for all :data:`TARGETS`. Road and direction use rules."""

    def enrich(df: DataFrame) -> DataFrame:
        fields = extracted_fields("description")
        for target in (SEVERITY, EMERGENCY):
            prediction = F.col(_PREDICTION_PREFIX + target.column).cast("string")
            fields = fields.withField(target.column, prediction)
        return predict(df, classifiers, _PREDICTION_PREFIX).select(
            *df.columns,
            F.col(_PREDICTION_PREFIX + CATEGORY.column).alias("incident_category"),
            fields.alias("extracted_fields"),
        )

    return enrich


def load_classifier_enricher(folder: str) -> Enricher:
    """Call :func:`make_classifier_enricher` on the classifiers saved by :func:`train_and_save`."""
    load = partial(TextClassifier.load, folder)
    return make_classifier_enricher(
        run_concurrently(SparkSession.active(), load, TARGETS)
    )


def accuracy(predictions: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Return each ``target``'s count of known ``labels`` and its ``predicted_<target>`` accuracy."""

    def score(target: Target) -> Column:
        label = F.col(target.column)
        is_known = F.lit(None in target.values) | label.isNotNull()
        is_correct = F.when(
            is_known, label.eqNullSafe(F.col(_PREDICTION_PREFIX + target.column))
        )
        return F.struct(
            F.lit(target.column).alias("target"),
            F.count(is_correct).alias("labels"),
            F.avg(is_correct.cast("int")).alias("accuracy"),
        )

    return predictions.agg(F.array(*map(score, targets)).alias("scores")).select(
        F.inline("scores")
    )


def holdout_accuracy(
    labels: DataFrame, classifiers: Sequence[TextClassifier]
) -> DataFrame:
    """Compute the :func:`accuracy` of the classifiers on the holdout set."""
    predictions = predict(labels.filter("holdout"), classifiers, _PREDICTION_PREFIX)
    return accuracy(predictions, [classifier.target for classifier in classifiers])


def rule_accuracy(labels: DataFrame) -> DataFrame:
    """Compute the holdout :func:`accuracy` of the offline rules for all three targets."""
    fields = extracted_fields("description")
    rule_exprs = {
        CATEGORY: keyword_category("description"),
        SEVERITY: fields[SEVERITY.column],
        EMERGENCY: fields[EMERGENCY.column] == "true",
    }
    predictions = {
        _PREDICTION_PREFIX + target.column: expr for target, expr in rule_exprs.items()
    }
    return accuracy(labels.filter("holdout").withColumns(predictions), list(rule_exprs))


def train_and_report(
    labels: DataFrame, targets: Sequence[Target]
) -> list[TextClassifier]:
    """Train one classifier per target concurrently, and log each one's holdout accuracy."""
    classifiers = run_concurrently(labels.sparkSession, partial(train, labels), targets)
    for target, label_count, score in holdout_accuracy(labels, classifiers).collect():
        log.info(
            "Holdout accuracy for %s: %s over %d labels", target, score, label_count
        )
    return classifiers


def train_and_save(labels: DataFrame, folder: str) -> None:
    """Train and save classifiers for all :data:`TARGETS`. ``folder`` must not already hold any."""
    classifiers = train_and_report(labels, TARGETS)
    run_concurrently(
        labels.sparkSession, lambda classifier: classifier.save(folder), classifiers
    )

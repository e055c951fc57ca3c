"""Predict incident duration from the features available at report time."""

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.names import name_key
from lanecast.models.features import with_features, words
from lanecast.operators.durations import exact_percentiles
from lanecast.operators.rows import filter_no_pushdown

# Small enough for the normal equation solver, which takes one pass and caches nothing.
_NUM_FEATURES = 2**10
_REG_PARAM = 0.05
_TEST_EVERY_DAYS = 5


def split_by_day(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split incidents with a non-negative duration into training and test sets.

    Every fifth day of the month goes to the test set. Splitting by day keeps duplicate reports of
    an incident in the same set.
    """
    is_valid = F.col("duration_min") >= 0
    is_test = F.dayofmonth("start_time") % _TEST_EVERY_DAYS == 0
    return filter_no_pushdown(enriched, is_valid & ~is_test), filter_no_pushdown(
        enriched, is_valid & is_test
    )


def _featurize(incidents: DataFrame) -> DataFrame:
    categorical_features = {
        "category": F.col("incident_category"),
        "road": name_key("road_inc"),
        "weather": F.upper(F.trim("weather_raw")),
        "hour": F.col("hour"),
        "weekday": F.dayofweek("start_time"),
    }
    tokens = [
        F.concat_ws("=", F.lit(name), value)
        for name, value in categorical_features.items()
    ]
    return with_features(
        incidents, F.concat(words("description"), F.array(*tokens)), _NUM_FEATURES
    )


def train(incidents: DataFrame) -> GeneralizedLinearRegressionModel | None:
    """Fit a ridge regression on log duration, or return None if there are no incidents."""
    if incidents.isEmpty():
        return None
    # LinearRegression would solve the same equations, but rescan the data for its summary.
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=_REG_PARAM)
    return estimator.fit(
        _featurize(incidents).withColumn("label", F.log1p("duration_min"))
    )


def predict(
    incidents: DataFrame, model: GeneralizedLinearRegressionModel | None
) -> DataFrame:
    """Add a non-negative ``predicted_min``, computed without using the end time or duration."""
    if model is None:
        return incidents.withColumn("predicted_min", F.lit(0.0))
    minutes = F.expm1(F.greatest("prediction", F.lit(0.0))).alias("predicted_min")
    return model.transform(_featurize(incidents)).select(*incidents.columns, minutes)


def compare_with_median(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and of the training median."""
    percentiles = exact_percentiles(
        train_df.withColumn("everything", F.lit(1)), by="everything"
    )
    median = percentiles.agg(F.max("p50_min")).scalar()
    log_duration = F.log1p("duration_min")
    return predictions.withColumn("median_min", median).agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.log1p("predicted_min") - log_duration)).alias("model_error"),
        F.avg(F.abs(F.log1p("median_min") - log_duration)).alias("median_error"),
    )

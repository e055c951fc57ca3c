"""Data quality queries for the input tables and the rules applied to them."""

from pyspark.sql import DataFrame, SparkSession

from lanecast.jobs.history import validate_incidents
from lanecast.jobs.weather import validate_landing
from lanecast.operators import incident_quality, road_names, weather_quality
from lanecast.plans.dataset import Dataset
from lanecast.sources.warehouse import Warehouse


def incident_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and count incident rows with missing, unparseable or duplicate values."""
    data = Dataset(spark, data_dir)
    return validate_incidents(Warehouse.temporary(spark), data.read("incidents"))


def landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, incomplete and late lines per landed file, and quarantine invalid lines."""
    data = Dataset(spark, data_dir)
    return validate_landing(Warehouse.temporary(spark), data.read("weather_files"))


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each corridor's weather request failures and longest failure streak."""
    return weather_quality.poll_health(
        Dataset(spark, data_dir).read("weather_responses")
    )


def corridor_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag corridors with stale or no weather readings and report each corridor's longest gap."""
    data = Dataset(spark, data_dir)
    return weather_quality.corridor_freshness(
        data.read("weather_readings"), data.read("corridors")
    )


def corridor_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit corridors for missing or suspect road matches and incomplete road history."""
    data = Dataset(spark, data_dir)
    return road_names.audit_matches(data.read("weather_readings"), data.enriched())


def category_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of keyword-based categories against manual labels."""
    return incident_quality.category_confusion(
        Dataset(spark, data_dir).read("description_labels")
    )


def extraction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extracted roads and directions that match, contradict or could fill recorded values."""
    return incident_quality.extraction_agreement(Dataset(spark, data_dir).enriched())

"""Queries that analyze incidents, weather and risk over time."""

from pyspark.sql import DataFrame, SparkSession

from lanecast.operators import durations, incident_weather, risk_history, road_patterns
from lanecast.operators.descriptions import estimate_distinct_descriptions
from lanecast.plans.dataset import Dataset


def incident_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each incident to its road's latest weather reading in the preceding two hours."""
    dataset = Dataset(spark, data_dir)
    readings = dataset.read("weather_readings")
    return incident_weather.join_weather_at_start(
        dataset.enriched(), readings, dataset.roads()
    )


def incident_precip_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate precipitation with duration at the incident level, per category and overall."""
    return incident_weather.precipitation_effect(incident_weather_asof(spark, data_dir))


def risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-hour incident hit rate for each risk score band."""
    return risk_history.backtest(Dataset(spark, data_dir).outcomes())


def alert_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert count, precision and recall for each alert threshold."""
    return risk_history.threshold_curve(Dataset(spark, data_dir).outcomes())


def high_risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each corridor's episodes scoring 50 or more, with their start, peak and clear time."""
    dataset = Dataset(spark, data_dir)
    return risk_history.high_risk_episodes(
        dataset.read("weather_readings"), dataset.roads()
    )


def road_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each road's incidents by day of week and hour."""
    return road_patterns.week_profile(Dataset(spark, data_dir).enriched())


def road_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per road and day, with rolling totals for the last and previous 7 days."""
    return road_patterns.daily_trend(Dataset(spark, data_dir).enriched())


def secondary_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incidents that started on each collision's road and direction while it was open."""
    return road_patterns.secondary_incidents(Dataset(spark, data_dir).enriched())


def road_disruption_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's disruption periods with the peak number of concurrent incidents."""
    return road_patterns.disruption_periods(Dataset(spark, data_dir).enriched())


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles per category."""
    return durations.exact_percentiles(Dataset(spark, data_dir).enriched())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate duration quantiles per road."""
    return durations.approximate_road_quantiles(Dataset(spark, data_dir).enriched())


def approx_distinct_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct descriptions (model calls needed for enrichment), per month and overall."""
    return estimate_distinct_descriptions(Dataset(spark, data_dir).enriched())

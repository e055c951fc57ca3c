"""Queries for the dashboard and recurring analyst reports."""

from pyspark.sql import DataFrame, SparkSession

from lanecast import tables
from lanecast.jobs import dashboard, history
from lanecast.operators import reports
from lanecast.operators.model_enrichment import make_manual_label_enricher
from lanecast.operators.readings import latest_readings
from lanecast.operators.risk import top_risk_corridors
from lanecast.plans.dataset import Dataset
from lanecast.rules import COLLISION
from lanecast.sources.warehouse import Warehouse


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and mean duration per category, ranked by descending count."""
    return reports.category_summary(Dataset(spark, data_dir).enriched())


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of incidents for the pie chart."""
    return reports.category_share(Dataset(spark, data_dir).enriched())


def top_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten roads by incident count."""
    return reports.top_roads(Dataset(spark, data_dir).priors())


def roads_by_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten roads by collision count."""
    ranked = reports.roads_by_category(Dataset(spark, data_dir).enriched(), COLLISION)
    return ranked.withColumnRenamed("n", "collisions")


def highest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corridor with the highest current risk score."""
    return top_risk_corridors(Dataset(spark, data_dir).risk(), 1)


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all corridors ranked by risk, with their weather conditions, for the bar chart."""
    return reports.risk_report(Dataset(spark, data_dir).scores())


def hourly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by the hour of day in which they started."""
    return reports.hourly_histogram(Dataset(spark, data_dir).enriched())


def duration_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incident durations by operator-recorded weather."""
    return reports.durations_by(Dataset(spark, data_dir).enriched(), "weather_raw")


def precip_duration_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate current precipitation with historical mean incident duration across corridors."""
    return reports.precip_duration_correlation(Dataset(spark, data_dir).risk())


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: incident count, scored corridor count and maximum risk score."""
    data = Dataset(spark, data_dir)
    return reports.headline_figures(data.enriched(), data.scores())


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all dashboard metrics from stored tables; manual labels override keyword rules."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    enricher = make_manual_label_enricher(data.read("description_labels"))
    history.store_enriched(warehouse, data.typed(), enricher)
    history.store_priors(warehouse, warehouse.table(tables.INCIDENTS_ENRICHED))
    warehouse.register(tables.WEATHER_LIVE, data.path("weather_readings"), "parquet")
    warehouse.replace(
        tables.WEATHER_LATEST, latest_readings(data.read("weather_readings"))
    )
    dashboard.refresh_dashboard(warehouse)
    return dashboard.read_dashboard_metrics(warehouse)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows after each pipeline stage to show where rows are dropped."""
    data = Dataset(spark, data_dir)
    stages = {
        "raw": data.read("incidents"),
        "typed": data.typed(),
        "enriched": data.enriched(),
        "weather": data.read("weather_readings"),
    }
    return reports.row_counts(stages)


def incident_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five classified incidents for a spot check."""
    return reports.preview(Dataset(spark, data_dir).enriched())

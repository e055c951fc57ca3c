"""Streaming queries that process the input tables to completion and return the stored results."""

from pyspark.sql import DataFrame, SparkSession

from lanecast import tables
from lanecast.jobs import merges
from lanecast.operators.incidents import enrich_incidents, parse_incident_times
from lanecast.plans.dataset import Dataset
from lanecast.schemas import READING_COLUMNS
from lanecast.sources.warehouse import Warehouse
from lanecast.streaming import live, windows
from lanecast.streaming.control import await_streams
from lanecast.streaming.exports import start_export_merges
from lanecast.streaming.ingest import start_deduplication, start_quarantine


def stream_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update corridor risk scores and the top eight alerts as readings arrive."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(tables.ROAD_PRIORS, dataset.priors())
    await_streams(live.start_live_risk(dataset.stream("weather_readings"), warehouse))
    return live.read_live_risk(warehouse)


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reading and the cumulative reading count for each corridor."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    await_streams(
        live.start_latest_readings(dataset.stream("weather_readings"), warehouse)
    )
    return warehouse.table(tables.WEATHER_LATEST)


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid readings, however late duplicates arrive, and quarantine invalid ones."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    readings = dataset.stream("weather_readings")
    await_streams(
        start_deduplication(readings, warehouse), start_quarantine(readings, warehouse)
    )
    return warehouse.table(tables.WEATHER_CLEAN).select(*READING_COLUMNS)


def stream_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by corridor and hour, updating windows when late readings arrive."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    await_streams(
        windows.start_hourly_weather(dataset.stream("weather_readings"), warehouse)
    )
    return windows.read_hourly_weather(warehouse)


def stream_risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk over three-hour sliding windows to distinguish sustained risk from spikes."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    await_streams(
        windows.start_risk_periods(
            dataset.stream("weather_readings"), dataset.roads(), warehouse
        )
    )
    return windows.read_risk_periods(warehouse)


def stream_storm_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each corridor's severe readings into storm sessions with gaps of at most two hours."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    await_streams(windows.start_storms(dataset.stream("weather_readings"), warehouse))
    return windows.read_storms(warehouse)


def stream_incident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current row for each incident and update the priors as CSV exports arrive."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    merges.seed_priors(warehouse, dataset.read("incidents"))
    merges.upsert_incidents(warehouse, dataset.read("incidents"))
    await_streams(start_export_merges(warehouse, dataset.restored("incident_files")))
    return warehouse.table(tables.INCIDENTS_CURRENT)


def stream_incident_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the incident and weather streams by road and hour."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    incidents = enrich_incidents(parse_incident_times(dataset.stream("incidents")))
    readings = dataset.stream("weather_readings")
    await_streams(
        windows.start_road_hours(incidents, readings, dataset.roads(), warehouse)
    )
    return windows.read_road_hours(warehouse)

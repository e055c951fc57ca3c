"""Queries that parse, ingest and inspect weather readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast import tables
from lanecast.jobs.weather import ingest_landing, replay_archive
from lanecast.operators import readings
from lanecast.operators.weather_quality import last_files
from lanecast.plans.dataset import Dataset
from lanecast.sources.folders import list_files
from lanecast.sources.storage import create_scratch_folder
from lanecast.sources.warehouse import Warehouse


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse recorded weather API responses into readings."""
    dataset = Dataset(spark, data_dir)
    return readings.parse_observations(
        dataset.read("weather_responses"), dataset.read("corridors")
    )


def weather_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into an empty readings table, stop, and return that table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    ingest_landing(warehouse, dataset.restored("weather_files"))
    return warehouse.table(tables.WEATHER_LIVE)


def weather_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstrate exactly-once file ingestion across restarts.

    Ingestion runs three times: after the files from the first half of the time range land, after
    the remaining files land, and once more with no new files.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    files = dataset.read("weather_files")
    landed_micros = F.unix_micros("landed_at")
    in_first_half = (
        2 * landed_micros
        <= files.agg(F.min(landed_micros) + F.max(landed_micros)).scalar()
    )
    batches = [
        files.filter(in_first_half),
        files.filter(~in_first_half),
        files.filter(F.lit(False)),
    ]
    return replay_archive(warehouse, batches, create_scratch_folder(spark))


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five file names in the landing folder, with the total file count."""
    return last_files(
        list_files(spark, Dataset(spark, data_dir).restored("weather_files"))
    )


def latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each corridor."""
    return readings.latest_readings(Dataset(spark, data_dir).read("weather_readings"))


def recent_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent readings across all corridors."""
    return readings.recent_readings(Dataset(spark, data_dir).read("weather_readings"))


def precip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corridor's precipitation time series for the dashboard's line chart."""
    return readings.precipitation_series(
        Dataset(spark, data_dir).read("weather_readings")
    )

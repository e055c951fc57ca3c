"""Validate and ingest the weather files in the landing folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanecast import tables
from lanecast.operators.weather_quality import (
    classify_lines,
    summarize_lines,
    filter_invalid_lines,
)
from lanecast.sources.folders import restore_files
from lanecast.sources.landing import stream_landed_readings
from lanecast.sources.storage import materialize
from lanecast.sources.warehouse import Warehouse
from lanecast.streaming.control import AVAILABLE_NOW, RunMode, await_streams
from lanecast.streaming.ingest import start_ingest
from lanecast.streaming.live import start_latest_readings


def ingest_readings(
    warehouse: Warehouse, readings: DataFrame, mode: RunMode = AVAILABLE_NOW
) -> int:
    """Append a stream to the readings table, await termination and return the table's row count."""
    await_streams(start_ingest(readings, warehouse, mode))
    return warehouse.report_rows(tables.WEATHER_LIVE)


def ingest_landing(
    warehouse: Warehouse, landing_folder: str, mode: RunMode = AVAILABLE_NOW
) -> int:
    """Ingest landed files not yet recorded in the checkpoint and return the table's row count."""
    readings = stream_landed_readings(
        warehouse.spark, landing_folder, mode.max_files_per_batch
    )
    return ingest_readings(warehouse, readings, mode)


def start_landing_streams(
    warehouse: Warehouse, landing_folder: str, mode: RunMode = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Stream the landing folder into both the readings table and the latest readings table."""
    readings = stream_landed_readings(
        warehouse.spark, landing_folder, mode.max_files_per_batch
    )
    ingest_query = start_ingest(readings, warehouse, mode)
    try:
        return [
            ingest_query,
            start_latest_readings(readings, warehouse, RunMode(mode.every)),
        ]
    except BaseException:
        ingest_query.stop()
        raise


def replay_archive(
    warehouse: Warehouse, file_batches: Iterable[DataFrame], landing_folder: str
) -> DataFrame:
    """Backfill the readings table, landing and ingesting one batch of archived files per run.

    Returns one row per ``run`` with the rows added, total rows and latest timestamp after it.
    """
    table = tables.WEATHER_LIVE
    total_rows = warehouse.table(table).count() if warehouse.has_table(table) else 0
    run_stats = []
    for run_number, files in enumerate(file_batches, start=1):
        restore_files(files, landing_folder)
        previous_total = total_rows
        total_rows = ingest_landing(warehouse, landing_folder)
        latest_ts = warehouse.table(table).agg(F.max("ts")).first()[0]
        run_stats.append(
            (run_number, total_rows - previous_total, total_rows, latest_ts)
        )
    schema = "run int, rows_added bigint, rows_total bigint, newest_ts string"
    return warehouse.spark.createDataFrame(run_stats, schema)


def validate_landing(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Quarantine invalid lines from landed files and return per-file line counts by class."""
    lines = materialize(classify_lines(files))
    warehouse.replace(tables.LANDING_QUARANTINE, filter_invalid_lines(lines))
    return summarize_lines(lines)

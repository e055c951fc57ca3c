"""Helpers for building test input rows, DataFrames and files."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanecast import schemas
from lanecast.operators.incidents import enrich_incidents, parse_incident_times

CSV_HEADER = ",".join(schemas.INCIDENT_COLUMNS)

# Disable auto-broadcast and partition coalescing so small tables are planned like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_df(spark: SparkSession, rows: list[tuple | dict], ddl: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Naive timestamps are treated as UTC."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_incident(**overrides) -> dict:
    """Build a raw incident record, defaulting to a ten-minute collision on T-48."""
    defaults = {
        "incident_id": "1",
        "direction": "NORTHBOUND",
        "road_inc": "T-48",
        "start_time": "3/1/2024 8:00",
        "end_time": "3/1/2024 8:10",
        "description": "Collision",
    }
    return defaults | overrides


def enriched(spark: SparkSession, incidents: list[dict]) -> DataFrame:
    """Create a parsed and enriched DataFrame from raw incident records."""
    return enrich_incidents(
        parse_incident_times(create_df(spark, incidents, schemas.INCIDENTS))
    )


def reading(time_of_day: str | None = "08:00:00", **overrides) -> dict:
    """Build a reading record, defaulting to calm weather on T-48 on 1 March 2024."""
    defaults = {
        "ts": time_of_day and f"2024-03-01T{time_of_day}",
        "corridor": "T-48 (Dale)",
        "lat": 50.0,
        "lon": 8.0,
        "temp_c": 10.0,
        "precip_mm": 0.0,
        "wind_kmh": 0.0,
        "weather_code": 0,
    }
    return defaults | overrides


def readings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame of weather readings."""
    return create_df(spark, rows, schemas.READINGS)


def priors(spark: SparkSession, incident_counts: dict[str, int]) -> DataFrame:
    """Create a DataFrame of road priors with the given incident count per road."""
    rows = [(road, count, 30.0) for road, count in incident_counts.items()]
    return create_df(
        spark, rows, "road string, incident_count bigint, avg_duration_min double"
    )


def write_export(path: Path, incidents: list[dict]) -> None:
    """Write incidents as a CSV export. Values must not contain commas or quotes."""
    columns = schemas.INCIDENT_COLUMNS
    lines = [",".join(row.get(name) or "" for name in columns) for row in incidents]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([CSV_HEADER, *lines]) + "\n")


def write_landing_file(path: Path, rows: list[dict]) -> None:
    """Write readings to a JSON Lines landing file."""
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(json.dumps(row) + "\n" for row in rows))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

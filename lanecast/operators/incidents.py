"""Parsing and enrichment of raw incident records."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.text import extracted_fields, keyword_category
from lanecast.functions.times import (
    INCIDENT_TIME,
    TimeFormat,
    parse_incident_time,
    minutes_between,
)
from lanecast.schemas import INCIDENT_COLUMNS

# Adds `incident_category` and `extracted_fields` to a DataFrame with a `description` column.
Enricher = Callable[[DataFrame], DataFrame]


def parse_incident_times(
    raw: DataFrame, time_format: TimeFormat = INCIDENT_TIME
) -> DataFrame:
    """Parse the start and end times and derive the duration, start hour and weekday (Sunday is 1).

    No rows are dropped: unparseable timestamps and the values derived from them become null.
    """
    timestamps = {
        name: parse_incident_time(name, time_format)
        for name in ("start_time", "end_time")
    }
    derived_cols = {
        "duration_min": minutes_between("start_time", "end_time"),
        "hour": F.hour("start_time"),
        "dow": F.dayofweek("start_time"),
    }
    return (
        raw.select(*INCIDENT_COLUMNS).withColumns(timestamps).withColumns(derived_cols)
    )


def classify_by_keywords(rows: DataFrame) -> DataFrame:
    """Add a keyword-based ``incident_category`` to every row, even if its description is null."""
    return rows.withColumn("incident_category", keyword_category("description"))


def enrich_by_rules(rows: DataFrame) -> DataFrame:
    """Enrich rows with the offline rules. This :data:`Enricher` needs no model and no shuffle."""
    fields = extracted_fields("description")
    return classify_by_keywords(rows).withColumn("extracted_fields", fields)


def enrich_incidents(
    incidents: DataFrame, enricher: Enricher = enrich_by_rules
) -> DataFrame:
    """Drop parsed incidents with no description, then add the category and extracted fields."""
    with_description = incidents.filter(F.col("description").isNotNull()).select(
        "incident_id",
        "road_inc",
        "direction",
        "start_time",
        "end_time",
        "duration_min",
        "hour",
        "description",
        F.col("weather").alias("weather_raw"),
    )
    return enricher(with_description)


def flatten_extracted_fields(rows: DataFrame) -> DataFrame:
    """Replace the ``extracted_fields`` struct with four top-level columns."""
    fields = F.col("extracted_fields")
    flattened_cols = {
        "extracted_road": fields["road"],
        "extracted_direction": fields["direction"],
        "extracted_severity": fields["severity"],
        "involves_emergency_vehicles": fields["involves_emergency_vehicles"],
    }
    return rows.withColumns(flattened_cols).drop("extracted_fields")


def filter_incidents_with_road(incidents: DataFrame) -> DataFrame:
    """Keep incidents with a non-null road name and add it in upper case as ``road``."""
    return incidents.filter(F.col("road_inc").isNotNull()).withColumn(
        "road", F.upper("road_inc")
    )

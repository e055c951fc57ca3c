"""Point-in-time join of incidents to the weather at their start time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.stats import correlation
from lanecast.operators.asof import asof_join
from lanecast.operators.incidents import filter_incidents_with_road
from lanecast.operators.readings import filter_valid_readings
from lanecast.operators.rows import aggregate_with_total, filter_no_pushdown
from lanecast.operators.skew import lookup
from lanecast.schemas import MEASUREMENTS


def join_weather_at_start(
    enriched: DataFrame,
    readings: DataFrame,
    roads: DataFrame,
    max_age: timedelta = timedelta(hours=2),
) -> DataFrame:
    """As-of join each incident to the latest reading from any corridor on its road.

    ``roads`` maps corridors to roads. Incidents with no reading within ``max_age`` before their
    start time are dropped.
    """
    incidents = filter_incidents_with_road(enriched).select(
        "incident_id", "road", "start_time", "duration_min", "incident_category"
    )
    reading_cols = ["corridor", "reading_time", *MEASUREMENTS]
    road_readings = filter_valid_readings(lookup(readings, roads, ["corridor"])).select(
        "road", *reading_cols
    )
    tiebreakers = [F.asc("corridor"), *(F.desc(name) for name in MEASUREMENTS)]
    joined = asof_join(
        incidents,
        road_readings,
        "road",
        "start_time",
        "reading_time",
        max_age,
        tiebreakers,
    )
    return joined.select(*incidents.columns, *reading_cols)


def precipitation_effect(incidents_with_weather: DataFrame) -> DataFrame:
    """Summarize how duration correlates with precipitation, per category and overall ('All')."""
    precip = F.col("precip_mm")
    duration = F.col("duration_min")
    non_null = filter_no_pushdown(
        incidents_with_weather, precip.isNotNull() & duration.isNotNull()
    )
    return aggregate_with_total(
        non_null.select("incident_category", precip, duration),
        "incident_category",
        "All",
        F.count(duration).alias("n"),
        correlation("precip_mm", "duration_min").alias("correlation"),
        F.avg(F.when(precip > 0, duration)).alias("avg_wet_min"),
        F.avg(F.when(precip <= 0, duration)).alias("avg_dry_min"),
    )

"""Parsing of weather service responses, and queries over the resulting readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.functions.strict_json import parse_object
from lanecast.functions.times import format_reading_time, reading_time
from lanecast.operators.ranking import add_row_number, top_k
from lanecast.operators.rows import filter_no_pushdown
from lanecast.schemas import MEASUREMENTS, READING_COLUMNS
from lanecast.sources.weather_service import SERVICE_FIELDS

# Structs compare field by field with nulls first, so this picks the lexicographically greatest `ts`
# and breaks ties on the measurements. It supports map-side partial aggregation and streaming.
LATEST_READING_EXPR = f"max(struct(ts, {', '.join(MEASUREMENTS)}))"


def parse_current_conditions(body_col: str) -> Column:
    """Parse a response's 'current' object into a map, or null if the response is invalid."""
    return parse_object(body_col, "current map<string, string>")["current"]


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Add a ``usable`` flag, ``ts`` and the four measurement columns to each response.

    Precipitation and wind default to 0 when missing or null. The weather code defaults to 0 when
    missing, but an explicit null is preserved. Temperature has no default.
    """
    current = F.col("_current")

    def extract_measurement(measurement: str, data_type: str = "double") -> Column:
        return current[SERVICE_FIELDS[measurement]].try_cast(data_type)

    has_code = F.map_contains_key(current, SERVICE_FIELDS["weather_code"])
    reading_cols = {
        "usable": current.isNotNull(),
        "ts": format_reading_time("fetched_at"),
        "temp_c": extract_measurement("temp_c"),
        "precip_mm": F.zeroifnull(extract_measurement("precip_mm")),
        "wind_kmh": F.zeroifnull(extract_measurement("wind_kmh")),
        "weather_code": F.when(
            has_code, extract_measurement("weather_code", "int")
        ).otherwise(0),
    }
    parsed = responses.withColumn("_current", parse_current_conditions("body"))
    return parsed.withColumns(reading_cols).drop("_current")


def parse_observations(responses: DataFrame, corridors: DataFrame) -> DataFrame:
    """Return one reading per valid response for a known corridor, at the corridor's coordinates."""
    valid_responses = filter_no_pushdown(flatten_responses(responses), F.col("usable"))
    return valid_responses.join(corridors, "corridor").select(
        "request_id", *READING_COLUMNS
    )


def latest_readings_sql(readings: str) -> str:
    """Build SQL that selects the latest reading per corridor from the ``readings`` table."""
    return f"""
        SELECT corridor, newest.*
        FROM (
            SELECT corridor, {LATEST_READING_EXPR} AS newest
            FROM {readings}
            WHERE corridor IS NOT NULL
            GROUP BY corridor
        )"""


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per corridor, regardless of age, from batch or streaming input."""
    return readings.sparkSession.sql(
        latest_readings_sql("{readings}"), readings=readings
    )


def polled_corridors(readings: DataFrame) -> DataFrame:
    """Return each distinct ``corridor`` that has a reading."""
    return readings.select("corridor").filter(F.col("corridor").isNotNull()).distinct()


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null corridor and a valid ``ts``, parsed into ``reading_time``."""
    with_corridor = readings.filter(F.col("corridor").isNotNull())
    parsed = with_corridor.withColumn("reading_time", reading_time("ts"))
    return filter_no_pushdown(parsed, F.col("reading_time").isNotNull())


def recent_readings(readings: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` latest readings by ``ts`` across all corridors."""
    order_by = [
        F.desc("ts"),
        F.asc_nulls_last("corridor"),
        *(F.desc(name) for name in (*MEASUREMENTS, "lat", "lon")),
    ]
    return top_k(readings, k, order_by).select("position", *READING_COLUMNS)


def precipitation_series(readings: DataFrame) -> DataFrame:
    """Return each corridor's precipitation time series, numbered chronologically."""
    series = readings.select("corridor", "ts", "precip_mm").filter(
        F.col("corridor").isNotNull() & F.col("ts").isNotNull()
    )
    numbered = add_row_number(series, ["ts", "precip_mm"], within=["corridor"])
    return numbered.select("corridor", "position", "ts", "precip_mm")

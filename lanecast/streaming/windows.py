"""Streaming aggregations of readings by hourly window, sliding window and storm session."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanecast import tables
from lanecast.functions.times import truncate_to_hour, floor_time
from lanecast.operators.incidents import filter_incidents_with_road
from lanecast.operators.readings import filter_valid_readings
from lanecast.operators.risk import with_live_points, with_score
from lanecast.operators.rows import filter_no_pushdown
from lanecast.operators.skew import Dimension
from lanecast.rules import COLLISION, DEFAULT_SCORING, ScoreRules
from lanecast.sources.warehouse import Warehouse
from lanecast.streaming.control import AVAILABLE_NOW, RunMode
from lanecast.streaming.merging import Rollup

# Session gap: the maximum time between consecutive severe readings in the same storm.
STORM_GAP = timedelta(hours=2)

WEATHER_HOURLY_ROLLUP = Rollup(
    tables.WEATHER_HOURLY,
    ["corridor"],
    "hour_start",
    {
        "readings": "sum",
        "precip_readings": "sum",
        "total_precip_mm": "sum",
        "max_precip_mm": "max",
        "max_wind_kmh": "max",
        "min_temp_c": "min",
    },
    {"avg_precip_mm": "try_divide(total_precip_mm, precip_readings)"},
)

RISK_PERIODS_ROLLUP = Rollup(
    tables.RISK_PERIODS,
    ["corridor", "road"],
    "period_start",
    {"readings": "sum", "total_risk_score": "sum", "max_risk_score": "max"},
    {"avg_risk_score": "total_risk_score / readings"},
)

STORM_SLOTS_ROLLUP = Rollup(
    tables.STORM_SLOTS,
    ["corridor"],
    "slot_start",
    {
        "first_at": "min",
        "last_at": "max",
        "readings": "sum",
        "max_precip_mm": "max",
        "max_wind_kmh": "max",
    },
)

ROAD_HOURS_ROLLUP = Rollup(
    tables.ROAD_HOURS,
    ["road"],
    "hour_start",
    {
        "incident_count": "sum",
        "collisions": "sum",
        "readings": "sum",
        "max_precip_mm": "max",
        "min_temp_c": "min",
    },
)


def _bigint_one() -> Column:
    return F.lit(1).cast("bigint")


def _to_partial_aggregates(readings: DataFrame) -> DataFrame:
    """Convert each valid reading to a partial aggregate that a rollup can merge."""
    return filter_valid_readings(readings).withColumns(
        {
            "hour_start": truncate_to_hour("reading_time"),
            "first_at": F.col("reading_time"),
            "last_at": F.col("reading_time"),
            "readings": _bigint_one(),
            "precip_readings": F.col("precip_mm").isNotNull().cast("bigint"),
            "total_precip_mm": F.col("precip_mm"),
            "max_precip_mm": F.col("precip_mm"),
            "max_wind_kmh": F.col("wind_kmh"),
            "min_temp_c": F.col("temp_c"),
        }
    )


def start_hourly_weather(
    readings: DataFrame, warehouse: Warehouse, mode: RunMode = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that aggregates weather by corridor and clock hour."""
    return WEATHER_HOURLY_ROLLUP.start(
        _to_partial_aggregates(readings), warehouse, mode
    )


def read_hourly_weather(warehouse: Warehouse) -> DataFrame:
    """Read the aggregates written by :func:`start_hourly_weather`."""
    return WEATHER_HOURLY_ROLLUP.read(warehouse).select(
        "corridor",
        "hour_start",
        "readings",
        "avg_precip_mm",
        "max_precip_mm",
        "max_wind_kmh",
        "min_temp_c",
    )


def start_risk_periods(
    readings: DataFrame,
    corridor_roads: DataFrame,
    warehouse: Warehouse,
    mode: RunMode = AVAILABLE_NOW,
    rules: ScoreRules = DEFAULT_SCORING,
) -> StreamingQuery:
    """Start a stream that aggregates risk by corridor over three-hour windows sliding hourly.

    ``corridor_roads`` maps each corridor to its road and incident count. It is read once at startup.
    """
    road_dim = Dimension.store(corridor_roads, ["corridor"])

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return with_score(road_dim.join(batch_df), rules).select(
            "corridor",
            "road",
            F.window("reading_time", "3 hours", "1 hour")["start"].alias(
                "period_start"
            ),
            _bigint_one().alias("readings"),
            F.col("risk_score").cast("bigint").alias("total_risk_score"),
            F.col("risk_score").alias("max_risk_score"),
        )

    points_df = with_live_points(filter_valid_readings(readings), rules)
    projected_df = points_df.select("corridor", "reading_time", "live_points")
    return RISK_PERIODS_ROLLUP.start(projected_df, warehouse, mode, score_batch)


def read_risk_periods(warehouse: Warehouse) -> DataFrame:
    """Read the aggregates written by :func:`start_risk_periods`."""
    return RISK_PERIODS_ROLLUP.read(warehouse).select(
        "corridor",
        "period_start",
        "road",
        "readings",
        "avg_risk_score",
        "max_risk_score",
    )


def start_storms(
    readings: DataFrame,
    warehouse: Warehouse,
    mode: RunMode = AVAILABLE_NOW,
    rules: ScoreRules = DEFAULT_SCORING,
) -> StreamingQuery:
    """Start a stream that aggregates severe readings by corridor and :data:`STORM_GAP` time slot.

    All readings in a slot belong to the same storm, so a late reading updates only one row,
    even when it merges two storms.
    """
    severe_df = readings.filter(F.col("weather_code").isin(*rules.storm_codes))
    slots_df = _to_partial_aggregates(severe_df).withColumn(
        "slot_start", floor_time("reading_time", STORM_GAP)
    )
    return STORM_SLOTS_ROLLUP.start(slots_df, warehouse, mode)


def read_storms(warehouse: Warehouse) -> DataFrame:
    """Sessionize the stored slots (at most twelve per corridor per day) into storms."""
    corridor_window = Window.partitionBy("corridor").orderBy("slot_start")
    is_new_storm = (
        F.col("first_at") > F.lag("last_at").over(corridor_window) + STORM_GAP
    )
    return (
        STORM_SLOTS_ROLLUP.read(warehouse)
        .withColumn("starts_anew", is_new_storm)
        .withColumn("storm", F.count_if("starts_anew").over(corridor_window))
        .groupBy("corridor", "storm")
        .agg(*map(F.expr, STORM_SLOTS_ROLLUP.aggregates))
        .drop("storm")
    )


def start_road_hours(
    enriched_incidents: DataFrame,
    readings: DataFrame,
    corridor_roads: DataFrame,
    warehouse: Warehouse,
    mode: RunMode = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that aggregates incidents and weather by road and clock hour.

    The two input streams are unioned and aggregated. A stream-stream join would match every
    incident on a busy road with each of its readings, and would need unbounded state on both sides.
    """
    timestamped_df = filter_no_pushdown(
        filter_incidents_with_road(enriched_incidents), F.col("start_time").isNotNull()
    )
    incidents_df = timestamped_df.select(
        "road",
        truncate_to_hour("start_time").alias("hour_start"),
        _bigint_one().alias("incident_count"),
        (F.col("incident_category") == COLLISION).cast("bigint").alias("collisions"),
    )
    weather_df = _to_partial_aggregates(readings).select(
        "corridor", "hour_start", "readings", "max_precip_mm", "min_temp_c"
    )
    road_dim = Dimension.store(
        corridor_roads.selectExpr("corridor", "road AS paired_road"), ["corridor"]
    )

    def resolve_roads(batch_df: DataFrame) -> DataFrame:
        joined_df = road_dim.join(batch_df, "left").withColumn(
            "road", F.coalesce("road", "paired_road")
        )
        return joined_df.filter(F.col("road").isNotNull())

    unioned_df = incidents_df.unionByName(weather_df, allowMissingColumns=True)
    return ROAD_HOURS_ROLLUP.start(unioned_df, warehouse, mode, resolve_roads)


def read_road_hours(warehouse: Warehouse) -> DataFrame:
    """Read the aggregates from :func:`start_road_hours` that have both incidents and readings."""
    hourly_df = ROAD_HOURS_ROLLUP.read(warehouse).filter(
        "incident_count > 0 AND readings > 0"
    )
    return hourly_df.select("road", "hour_start", *ROAD_HOURS_ROLLUP.measures)

"""Temporal incident patterns and overlap analysis per road."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.operators.incidents import filter_incidents_with_road
from lanecast.operators.rows import filter_no_pushdown
from lanecast.operators.sequences import find_runs, running_total, split_by_time
from lanecast.operators.skew import Dimension, busy_keys
from lanecast.rules import COLLISION, MIN_INCIDENTS
from lanecast.sources.storage import materialize

# Incident times have minute precision, so a road has at most 1,440 distinct timestamps per block.
_BLOCK_DURATION = timedelta(days=1)


def _count_per_road(
    enriched: DataFrame, buckets: list[Column | str], min_incidents: int
) -> DataFrame:
    """Count incidents per road and time bucket, for roads that have a prior.

    The windows here and in the callers process one row per bucket, not individual incidents.
    """
    counts = (
        filter_incidents_with_road(enriched)
        .groupBy("road", *buckets)
        .agg(F.count("*").alias("n"))
    )
    has_prior = F.sum("n").over(Window.partitionBy("road")) >= min_incidents
    eligible = (
        counts.withColumn("_has_prior", has_prior)
        .filter("_has_prior")
        .drop("_has_prior")
    )
    # Incidents with a null start time count towards the prior but have no time bucket.
    return eligible.dropna()


def week_profile(enriched: DataFrame, min_incidents: int = MIN_INCIDENTS) -> DataFrame:
    """Count incidents per road, day of week and hour, with their share of the road's total."""
    buckets = [F.dayofweek("start_time").alias("dow"), "hour"]
    counts = _count_per_road(enriched, buckets, min_incidents)
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("road"))
    )


def daily_trend(enriched: DataFrame, min_incidents: int = MIN_INCIDENTS) -> DataFrame:
    """Count incidents per road and day, with rolling totals for the last and previous 7 days."""
    counts = _count_per_road(
        enriched, [F.to_date("start_time").alias("start_date")], min_incidents
    )
    window = Window.partitionBy("road").orderBy("_day")
    return counts.withColumn("_day", F.unix_date("start_date")).select(
        *counts.columns,
        F.sum("n").over(window.rangeBetween(-6, 0)).alias("last_7_days"),
        F.zeroifnull(F.sum("n").over(window.rangeBetween(-13, -7))).alias(
            "previous_7_days"
        ),
    )


def secondary_incidents(enriched: DataFrame) -> DataFrame:
    """Count the incidents that started on each collision's road and direction while it was open.

    To avoid a pairwise join, ``followers`` is computed from a running total of incident starts:
    the total at the collision's end minus the total at its start.
    """
    keys = ["road", "direction"]
    is_collision = (F.col("incident_category") == COLLISION) & (
        F.col("duration_min") >= 0
    )
    with_direction = filter_incidents_with_road(enriched).filter(
        F.col("direction").isNotNull()
    )
    incidents = materialize(
        filter_no_pushdown(with_direction, F.col("start_time").isNotNull()).select(
            F.when(is_collision, F.col("incident_id")).alias("incident_id"),
            "road",
            F.upper("direction").alias("direction"),
            "start_time",
            F.when(is_collision, F.col("end_time")).alias("end_time"),
        )
    )
    collisions = incidents.filter(F.col("end_time").isNotNull())

    starts = incidents.select(*keys, "start_time", F.lit(1), F.isnotnull("end_time"))
    ends = collisions.select(*keys, "end_time", F.lit(0), F.lit(True))
    event_counts = (
        starts.union(ends)
        .toDF(*keys, "at", "starts", "asked")
        .groupBy(*keys, "at")
        .agg(F.sum("starts").alias("starts"), F.bool_or("asked").alias("asked"))
    )
    timelines = split_by_time(
        event_counts, busy_keys(incidents, keys), "at", _BLOCK_DURATION
    )
    cumulative = running_total(timelines, keys, "at", F.col("starts"), "so_far")
    totals = Dimension.store(
        cumulative.filter("asked").select(*keys, "at", "so_far"), [*keys, "at"]
    )

    def join_total(df: DataFrame, time_col: str, alias: str) -> DataFrame:
        return totals.join(df.withColumn("at", F.col(time_col))).withColumnRenamed(
            "so_far", alias
        )

    joined = join_total(
        join_total(collisions, "start_time", "by_start"), "end_time", "by_end"
    )
    return joined.select(
        *collisions.columns, F.expr("by_end - by_start").alias("followers")
    )


def disruption_periods(enriched: DataFrame) -> DataFrame:
    """Merge each road's overlapping or adjacent incident intervals into disruption periods.

    Starts and ends are netted per timestamp, which merges adjacent intervals. A period is then a
    run of timestamps after which at least one incident is open.
    """
    incidents = filter_no_pushdown(
        filter_incidents_with_road(enriched), F.col("duration_min") > 0
    )
    events = incidents.select(
        "road", F.posexplode(F.array("start_time", "end_time")).alias("is_end", "at")
    )
    event_counts = events.groupBy("road", "at").agg(
        F.sum(1 - F.col("is_end")).alias("starts"), F.sum("is_end").alias("ends")
    )
    hot_keys = busy_keys(filter_incidents_with_road(enriched), ["road"])
    timelines = split_by_time(event_counts, hot_keys, "at", _BLOCK_DURATION)
    cumulative = running_total(
        timelines, ["road"], "at", F.col("starts") - F.col("ends"), "open"
    )
    measures = {"starts": F.sum, "open": F.max}
    return find_runs(cumulative, "road", "at", F.col("open") > 0, measures).select(
        "road",
        F.col("first_at").alias("period_start"),
        F.col("ended_at").alias("period_end"),
        F.col("starts").alias("incident_count"),
        F.col("open").alias("peak_open"),
    )

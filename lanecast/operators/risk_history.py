"""Historical risk score analysis: high-risk episodes and backtesting against incidents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions.times import truncate_to_hour
from lanecast.operators.incidents import filter_incidents_with_road
from lanecast.operators.readings import filter_valid_readings
from lanecast.operators.risk import SCORE_TERMS, with_live_points, with_score
from lanecast.operators.sequences import find_runs, split_by_time
from lanecast.operators.skew import busy_keys, lookup
from lanecast.rules import DEFAULT_SCORING, ScoreRules
from lanecast.sources.storage import materialize


def _peak_scores(
    readings: DataFrame, roads: DataFrame, ts: Column, rules: ScoreRules
) -> DataFrame:
    """Return the maximum risk score and the maximum of each score term per corridor and ``ts``."""
    live_cols = ("weather_points", "condition_points", "live_points")
    peaks = (
        with_live_points(filter_valid_readings(readings), rules)
        .groupBy("corridor", ts.alias("at"))
        .agg(*(F.max(name).alias(name) for name in live_cols))
    )
    return with_score(lookup(peaks, roads, ["corridor"], key_source=readings), rules)


def high_risk_episodes(
    readings: DataFrame,
    roads: DataFrame,
    threshold: int = 50,
    rules: ScoreRules = DEFAULT_SCORING,
) -> DataFrame:
    """Find each corridor's episodes at or above ``threshold``. Data gaps do not end an episode."""
    scores = _peak_scores(readings, roads, F.col("reading_time"), rules)
    timelines = split_by_time(scores, busy_keys(readings, ["corridor"]), "at")
    is_high_risk = F.col("risk_score") >= threshold
    return find_runs(
        timelines, "corridor", "at", is_high_risk, {"risk_score": F.max}
    ).select(
        "corridor",
        F.col("first_at").alias("started_at"),
        F.col("last_at").alias("last_high_at"),
        F.col("ended_at").alias("cleared_at"),
        F.col("length").alias("point_count"),
        F.col("risk_score").alias("peak_score"),
    )


def hourly_outcomes(
    readings: DataFrame,
    roads: DataFrame,
    enriched: DataFrame,
    rules: ScoreRules = DEFAULT_SCORING,
) -> DataFrame:
    """Return peak scores per corridor and clock hour, with ``hit`` for a next-hour incident."""
    hourly_scores = _peak_scores(
        readings, roads, truncate_to_hour("reading_time"), rules
    )
    previous_hour = truncate_to_hour("start_time") - timedelta(hours=1)
    hit_hours = (
        filter_incidents_with_road(enriched)
        .select("road", previous_hour.alias("at"))
        .distinct()
    )
    # Both sides are aggregated by hour, so a hot road is spread over one join key per hour.
    hits = materialize(hit_hours.withColumn("_hit", F.lit(True)))
    labeled = hourly_scores.join(hits, ["road", "at"], "left")
    return labeled.select(
        "corridor",
        F.col("at").alias("hour_start"),
        *SCORE_TERMS,
        "risk_score",
        F.col("_hit").isNotNull().alias("hit"),
    )


def backtest(outcomes: DataFrame, band_width: int = 10) -> DataFrame:
    """Compute the incident hit rate per score band from :func:`hourly_outcomes`."""
    band = F.col("risk_score") - F.col("risk_score") % band_width
    band_counts = outcomes.groupBy(band.alias("score_band")).agg(
        F.count("*").alias("corridor_hours"), F.count_if("hit").alias("hits")
    )
    return band_counts.withColumn("hit_rate", F.col("hits") / F.col("corridor_hours"))


def threshold_curve(outcomes: DataFrame) -> DataFrame:
    """Compute precision and recall using each score in :func:`hourly_outcomes` as a threshold.

    An hour alerts if it scores at or above the threshold. ``precision`` is the fraction of alerted
    hours that were hits, and ``recall`` is the fraction of hits that were alerted. The
    unpartitioned windows process only one row per score.
    """
    score_counts = outcomes.groupBy(F.col("risk_score").alias("threshold")).agg(
        F.count("*").alias("hours"), F.count_if("hit").alias("hits")
    )
    window = Window.orderBy(F.desc("threshold"))
    alerted_hours = F.sum("hours").over(window)
    true_positives = F.sum("hits").over(window)
    return score_counts.select(
        "threshold",
        alerted_hours.alias("alerted_hours"),
        true_positives.alias("hits"),
        (true_positives / alerted_hours).alias("precision"),
        F.try_divide(true_positives, F.sum("hits").over(Window.partitionBy())).alias(
            "recall"
        ),
    )

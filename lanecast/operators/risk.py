"""Corridor risk scores (0 to 100) based on weather and the road's incident history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.functions import scoring
from lanecast.operators.matching import Match, best_match, best_match_sql
from lanecast.operators.readings import latest_readings_sql, polled_corridors
from lanecast.operators.skew import lookup
from lanecast.rules import DEFAULT_SCORING, ScoreRules
from lanecast.schemas import MEASUREMENTS

SCORE_TERMS = ("history_points", "weather_points", "condition_points")


def _scored_sql(matched_sql: str, rules: ScoreRules) -> str:
    return f"""
        SELECT corridor, road, ts, {", ".join(MEASUREMENTS)}, incident_count, avg_duration_min,
               {scoring.risk_score_sql(rules)} AS risk_score
        FROM ({matched_sql})"""


def corridor_risk_sql(
    readings: str,
    priors: str,
    rules: ScoreRules = DEFAULT_SCORING,
    match: Match = "contains",
    keep_unmatched: bool = False,
) -> str:
    """Build the :func:`corridor_risk` SQL over two named tables, usable as a view definition."""
    latest_subquery = f"({latest_readings_sql(readings)})"
    return _scored_sql(
        best_match_sql(latest_subquery, priors, match, keep_unmatched), rules
    )


def corridor_risk(
    readings: DataFrame,
    priors: DataFrame,
    rules: ScoreRules = DEFAULT_SCORING,
    match: Match = "contains",
    keep_unmatched: bool = False,
) -> DataFrame:
    """Score each corridor using its latest reading and the prior of its best-matching road.

    Unmatched corridors are dropped, even in severe weather, unless ``keep_unmatched`` is set.
    """
    query = corridor_risk_sql("{readings}", "{priors}", rules, match, keep_unmatched)
    return readings.sparkSession.sql(query, readings=readings, priors=priors)


def score_latest_sql(
    latest: str, priors: str, rules: ScoreRules = DEFAULT_SCORING
) -> str:
    """Build the :func:`score_latest` SQL over two named tables, usable as a view definition."""
    return _scored_sql(best_match_sql(latest, priors), rules)


def score_latest(
    latest: DataFrame, priors: DataFrame, rules: ScoreRules = DEFAULT_SCORING
) -> DataFrame:
    """Compute :func:`corridor_risk` for readings already deduplicated to one per corridor."""
    query = score_latest_sql("{latest}", "{priors}", rules)
    return latest.sparkSession.sql(query, latest=latest, priors=priors)


def corridor_roads(readings: DataFrame, priors: DataFrame) -> DataFrame:
    """Return the ``road`` and ``incident_count`` that :func:`corridor_risk` uses per corridor."""
    matched = best_match(polled_corridors(readings), priors)
    return matched.select("corridor", "road", "incident_count")


def risk_sort_order() -> list[Column]:
    """Return the sort order shared by all risk rankings."""
    return [F.desc("risk_score"), F.asc("corridor")]


def top_risk_corridors(risk: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` corridors by risk score."""
    return risk.orderBy(*risk_sort_order()).limit(k)


def with_live_points(
    readings: DataFrame, rules: ScoreRules = DEFAULT_SCORING
) -> DataFrame:
    """Add the two score terms that depend only on the reading, and their sum as ``live_points``.

    Jobs pre-aggregate on these columns before the road lookup to greatly reduce the join input.
    """
    terms = {
        "weather_points": F.expr(scoring.weather_points_sql(rules)),
        "condition_points": F.expr(scoring.condition_points_sql(rules)),
    }
    live_points = F.col("weather_points") + F.col("condition_points")
    return readings.withColumns(terms).withColumn("live_points", live_points)


def with_score(df: DataFrame, rules: ScoreRules = DEFAULT_SCORING) -> DataFrame:
    """Add ``history_points`` and ``risk_score`` from ``live_points`` and ``incident_count``."""
    score_sql = scoring.capped_sum_sql(rules, "history_points", "live_points")
    with_history = df.withColumn(
        "history_points", F.expr(scoring.history_points_sql(rules))
    )
    return with_history.withColumn("risk_score", F.expr(score_sql))


def score_readings(
    readings: DataFrame, roads: DataFrame, rules: ScoreRules = DEFAULT_SCORING
) -> DataFrame:
    """Score every reading for the corridors in ``roads``, including the individual score terms."""
    joined = lookup(with_live_points(readings, rules), roads, ["corridor"])
    return with_score(joined, rules).select(
        "corridor", "road", "ts", *SCORE_TERMS, "risk_score"
    )

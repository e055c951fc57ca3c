"""Reporting datasets for the dashboard and recurring analyst queries."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions.stats import correlation, mean_duration
from lanecast.operators.incidents import filter_incidents_with_road
from lanecast.operators.ranking import add_row_number, top_k
from lanecast.operators.risk import risk_sort_order
from lanecast.operators.rows import filter_no_pushdown


def durations_by(enriched: DataFrame, group_col: str) -> DataFrame:
    """Compute the incident count and mean duration, grouped by ``group_col``."""
    return enriched.groupBy(group_col).agg(
        F.count("*").alias("n"), mean_duration("duration_min").alias("avg_duration_min")
    )


def category_summary(enriched: DataFrame) -> DataFrame:
    """Compute the incident count and mean duration per category, ranked by count.

    The unpartitioned window processes only one row per category.
    """
    position = F.row_number().over(Window.orderBy(F.desc("n"), "incident_category"))
    return durations_by(enriched, "incident_category").withColumn("position", position)


def category_share(enriched: DataFrame) -> DataFrame:
    """Compute each category's share of all incidents.

    The unpartitioned window processes only one row per category.
    """
    counts = enriched.groupBy("incident_category").agg(F.count("*").alias("n"))
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy())
    )


def hourly_histogram(enriched: DataFrame) -> DataFrame:
    """Count incidents per start hour. Unparseable start times are grouped under a null hour."""
    return enriched.groupBy("hour").agg(F.count("*").alias("n"))


def preview(enriched: DataFrame, n: int = 5) -> DataFrame:
    """Return ``n`` arbitrary descriptions with their category."""
    return enriched.select("incident_category", "description").limit(n)


def top_roads(priors: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` roads by incident count."""
    return top_k(priors, k, [F.desc("incident_count"), "road"])


def roads_by_category(enriched: DataFrame, category: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` roads by incident count ``n`` for the given category."""
    filtered = filter_no_pushdown(
        filter_incidents_with_road(enriched), F.col("incident_category") == category
    )
    return top_k(
        filtered.groupBy("road").agg(F.count("*").alias("n")), k, [F.desc("n"), "road"]
    )


def risk_report(risk: DataFrame) -> DataFrame:
    """Return all corridors with their weather conditions and ``position`` in the risk ranking."""
    report = risk.select(
        "corridor",
        "road",
        "risk_score",
        "weather_code",
        "temp_c",
        "precip_mm",
        "wind_kmh",
        "incident_count",
    )
    return add_row_number(report, risk_sort_order())


def precip_duration_correlation(risk: DataFrame) -> DataFrame:
    """Correlate current precipitation with the road's mean incident duration.

    The correlation is across corridors and does not show whether rain prolongs an incident. For
    that, see :mod:`lanecast.operators.incident_weather`.
    """
    non_null = risk.dropna(subset=["precip_mm", "avg_duration_min"])
    return non_null.agg(
        F.count("*").alias("n"),
        correlation("precip_mm", "avg_duration_min").alias("correlation"),
    )


def headline_figures(enriched: DataFrame, risk: DataFrame) -> DataFrame:
    """Return one row with the incident count, scored corridor count and maximum risk score."""
    risk_stats = risk.agg(
        F.count("*").alias("corridor_count"),
        F.max("risk_score").alias("max_risk_score"),
    )
    return risk_stats.select(
        enriched.agg(F.count("*")).scalar().alias("incident_count"), "*"
    )


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each pipeline ``stage``."""
    counts = (
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("row_count"))
        for stage, df in stages.items()
    )
    return reduce(lambda left, right: left.union(right), counts)

"""Incident duration percentiles. A few incidents last weeks, which would skew a mean."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.operators.incidents import filter_incidents_with_road
from lanecast.operators.rows import filter_no_pushdown
from lanecast.rules import MIN_INCIDENTS

QUANTILES = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}


def _interpolate_quantile(quantile: float) -> Column:
    position = quantile * (F.col("n") - 1)

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("rows_so_far") > index, F.col("duration_min")))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * (position - F.floor(position))


def exact_percentiles(enriched: DataFrame, by: str = "incident_category") -> DataFrame:
    """Compute exact, linearly interpolated percentiles and the maximum duration per group.

    Uses a cumulative histogram with one row per distinct duration, so it scales to any group size
    without collecting the values in memory.
    """
    with_duration = filter_no_pushdown(enriched, F.col("duration_min").isNotNull())
    histogram = with_duration.groupBy(by, "duration_min").agg(
        F.count("*").alias("rows")
    )
    group_window = Window.partitionBy(by)
    cumulative = histogram.withColumns(
        {
            "n": F.sum("rows").over(group_window),
            "rows_so_far": F.sum("rows").over(group_window.orderBy("duration_min")),
        }
    )
    return cumulative.groupBy(by, "n").agg(
        *(
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in QUANTILES.items()
        ),
        F.max("duration_min").alias("longest_min"),
    )


def approximate_road_quantiles(
    enriched: DataFrame, rank_error: float = 0.001, min_incidents: int = MIN_INCIDENTS
) -> DataFrame:
    """Estimate duration quantiles per road with a prior, using mergeable sketches in one pass."""
    approx_quantiles = F.percentile_approx(
        "duration_min", list(QUANTILES.values()), int(1 / rank_error)
    )
    road_stats = (
        filter_incidents_with_road(enriched)
        .groupBy("road")
        .agg(
            F.count("*").alias("incident_count"),
            F.count("duration_min").alias("n"),
            approx_quantiles.alias("quantiles"),
        )
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    has_prior = F.col("incident_count") >= min_incidents
    return road_stats.filter(has_prior & (F.col("n") > 0)).select(
        "road", "n", *quantile_cols
    )

"""Road priors: per-road statistics aggregated from the incident history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.functions.names import name_key
from lanecast.functions.stats import mean_duration, mean_minutes, total_seconds
from lanecast.operators.incidents import filter_incidents_with_road
from lanecast.operators.rows import with_column_no_pushdown
from lanecast.rules import MIN_INCIDENTS

PARTIAL_AGG_KEYS = ("road", "hour", "incident_category")
PARTIAL_AGG_COLUMNS = ("incidents", "timed_incidents", "duration_seconds")


def _prior_agg_exprs() -> list[Column]:
    """Return a prior's aggregates. State is bounded by 24 hours plus one entry per category."""
    return [
        F.count("*").alias("incident_count"),
        mean_duration("duration_min").alias("avg_duration_min"),
        F.mode("hour", deterministic=True).alias("busiest_hour"),
        F.sort_array(F.collect_set("incident_category")).alias("observed_categories"),
    ]


def road_priors(enriched: DataFrame, min_incidents: int = MIN_INCIDENTS) -> DataFrame:
    """Compute the incident count, mean duration, busiest hour and categories per road.

    Roads below ``min_incidents`` are dropped. Only case is normalized, so 'T-48' and 'T 48' are
    distinct roads. Ties for the busiest hour resolve to the earliest hour.
    """
    priors = (
        filter_incidents_with_road(enriched).groupBy("road").agg(*_prior_agg_exprs())
    )
    return priors.filter(F.col("incident_count") >= min_incidents)


def pooled_priors(enriched: DataFrame, min_incidents: int = MIN_INCIDENTS) -> DataFrame:
    """Compute priors per ``road_key`` across all spellings, using the most frequent as ``road``."""
    # Names with no alphanumeric characters all share the empty key, so filter before aggregating.
    keyed = with_column_no_pushdown(
        filter_incidents_with_road(enriched), "road_key", name_key("road_inc")
    )
    priors = (
        keyed.filter(F.col("road_key") != "")
        .groupBy("road_key")
        .agg(
            F.count_distinct("road").alias("spellings"),
            F.mode("road", deterministic=True).alias("road"),
            *_prior_agg_exprs(),
        )
    )
    return priors.filter(F.col("incident_count") >= min_incidents)


def partial_agg_exprs() -> list[Column]:
    """Return the aggregates for :data:`PARTIAL_AGG_COLUMNS`, which sum exactly across inputs."""
    return [
        F.count("*").alias("incidents"),
        F.count("duration_min").alias("timed_incidents"),
        total_seconds("duration_min").alias("duration_seconds"),
    ]


def final_agg_exprs() -> list[Column]:
    """Return aggregates that merge :func:`partial_agg_exprs` into a count and mean duration."""
    return [
        F.sum("incidents").alias("incident_count"),
        mean_minutes(F.sum("duration_seconds"), F.sum("timed_incidents")).alias(
            "avg_duration_min"
        ),
    ]


def preaggregate_incidents(enriched: DataFrame) -> DataFrame:
    """Pre-aggregate incidents by road, hour and category, which is sufficient to compute priors."""
    return (
        filter_incidents_with_road(enriched)
        .groupBy(*PARTIAL_AGG_KEYS)
        .agg(*partial_agg_exprs())
    )


def priors_from_partial_aggs(
    partial_aggs: DataFrame, min_incidents: int = MIN_INCIDENTS
) -> DataFrame:
    """Compute :func:`road_priors` from partial aggregates.

    Any extra input columns are summed per road.
    """
    extra_cols = [
        name
        for name in partial_aggs.columns
        if name not in (*PARTIAL_AGG_KEYS, *PARTIAL_AGG_COLUMNS)
    ]
    # Each road has one row per hour and category, so both aggregations can share a shuffle by road.
    by_road = partial_aggs.repartition("road")
    hourly_aggs = by_road.groupBy("road", "hour").agg(
        *(F.sum(name).alias(name) for name in (*PARTIAL_AGG_COLUMNS, *extra_cols)),
        F.collect_set("incident_category").alias("categories"),
    )
    hour_sort_key = F.when(
        F.col("hour").isNotNull(), F.struct("incidents", -F.col("hour"))
    )
    categories = F.array_distinct(F.flatten(F.collect_list("categories")))
    priors = hourly_aggs.groupBy("road").agg(
        *final_agg_exprs(),
        F.max_by("hour", hour_sort_key).alias("busiest_hour"),
        F.sort_array(categories).alias("observed_categories"),
        *(F.sum(name).alias(name) for name in extra_cols),
    )
    return priors.filter(F.col("incident_count") >= min_incidents)

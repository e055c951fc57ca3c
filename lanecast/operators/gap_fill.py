"""Risk scores for corridors without fresh weather, imputed from the nearest fresh corridor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.scoring import risk_score_sql
from lanecast.functions.times import reading_time
from lanecast.operators.matching import best_match
from lanecast.operators.nearest import nearest_sites
from lanecast.operators.readings import latest_readings, filter_valid_readings
from lanecast.operators.skew import lookup
from lanecast.operators.weather_quality import with_freshness
from lanecast.rules import DEFAULT_SCORING, ScoreRules
from lanecast.schemas import MEASUREMENTS
from lanecast.sources.storage import materialize


def fill_weather_gaps(
    corridors: DataFrame,
    readings: DataFrame,
    priors: DataFrame,
    rules: ScoreRules = DEFAULT_SCORING,
) -> DataFrame:
    """Score 'stale' and 'never' polled corridors using their own prior and a ``donor`` reading.

    The donor is the nearest fresh corridor. There is no distance limit, so check ``distance_km``.
    The score is null if no donor exists. Corridors with an invalid latitude are excluded.
    """
    latest = latest_readings(filter_valid_readings(readings)).withColumn(
        "last_at", reading_time("ts")
    )
    locations = corridors.select("corridor", "lat", "lon").filter(
        "lat BETWEEN -90 AND 90"
    )
    freshness = locations.join(with_freshness(materialize(latest)), "corridor", "left")
    freshness = materialize(freshness.fillna({"status": "never"}))
    donors = freshness.filter("status = 'fresh'").withColumnRenamed("corridor", "site")
    gaps = freshness.filter("status != 'fresh'").select(
        "corridor", "status", "lat", "lon"
    )

    donor_weather = donors.select("site", "ts", *MEASUREMENTS)
    imputed_weather = lookup(nearest_sites(gaps, donors), donor_weather, ["site"])
    gaps_with_priors = best_match(gaps, priors, keep_unmatched=True)
    return lookup(
        gaps_with_priors, imputed_weather, ["lat", "lon"], "left", key_source=gaps
    ).select(
        "corridor",
        "status",
        F.col("site").alias("donor"),
        "distance_km",
        "ts",
        *MEASUREMENTS,
        "road",
        F.when(F.isnotnull("site"), F.expr(risk_score_sql(rules))).alias("risk_score"),
    )

"""Queries that match corridors to roads, compute risk scores and generate alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast import tables
from lanecast.jobs.application import publish_risk_view, run_application
from lanecast.jobs.weather import ingest_readings
from lanecast.models.hosted import HostedModel
from lanecast.operators import matching, risk
from lanecast.operators.alerts import generate_alerts, mark_alerted, with_prompts
from lanecast.operators.gap_fill import fill_weather_gaps
from lanecast.operators.readings import parse_observations, polled_corridors
from lanecast.operators.road_names import alias_groups, alias_priors
from lanecast.plans.dataset import Dataset
from lanecast.sources.folders import restore_files
from lanecast.sources.landing import stream_landed_readings
from lanecast.sources.storage import materialize, create_scratch_folder
from lanecast.sources.warehouse import Warehouse
from lanecast.streaming.control import alongside
from lanecast.streaming.ingest import start_ingest


def corridor_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the risk view, scoring each corridor from its latest reading and road priors."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.register(tables.WEATHER_LIVE, data.path("weather_readings"), "parquet")
    warehouse.replace(tables.ROAD_PRIORS, data.priors())
    return publish_risk_view(warehouse)


def corridor_risk_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all corridors, including unmatched ones, so their weather risk is still reported."""
    return Dataset(spark, data_dir).risk(keep_unmatched=True)


def corridor_risk_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score corridors by exact road name to avoid false matches on shorter route or place names."""
    return Dataset(spark, data_dir).risk(match="exact")


def corridor_risk_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every corridor using priors pooled across all spellings and aliases of its road."""
    data = Dataset(spark, data_dir)
    priors = alias_priors(data.enriched(), alias_groups(data.read("incidents")))
    readings = data.read("weather_readings")
    return risk.corridor_risk(readings, priors, match="exact", keep_unmatched=True)


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score corridors with stale or missing weather using the nearest fresh corridor's reading."""
    data = Dataset(spark, data_dir)
    return fill_weather_gaps(
        data.read("corridors"), data.read("weather_readings"), data.priors()
    )


def containment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all roads whose name is a substring of a corridor's name, ranked per corridor."""
    data = Dataset(spark, data_dir)
    return matching.containment_join(
        polled_corridors(data.read("weather_readings")), data.priors()
    )


def risk_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score and its three components for every reading, not just the latest."""
    data = Dataset(spark, data_dir)
    return risk.score_readings(data.read("weather_readings"), data.roads())


def alert_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the text model prompt for each corridor's alert."""
    prompts = with_prompts(Dataset(spark, data_dir).scores())
    return prompts.select("corridor", "risk_score", "prompt")


def corridor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for the eight highest-risk corridors using the offline template."""
    return generate_alerts(Dataset(spark, data_dir).scores()).drop(
        "written_by", "model_error"
    )


def hosted_model_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the top eight corridor alerts using the hosted model configured in the session.

    ``written_by`` is 'template' for rows with no model response, or all rows if no model is set.
    """
    return generate_alerts(
        Dataset(spark, data_dir).scores(), HostedModel.from_session(spark)
    )


def risk_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV exports, landed files and recorded weather responses."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    result = run_application(
        warehouse,
        csv_folder=data.restored("incident_files"),
        landing_folder=data.restored("weather_files"),
        new_readings=parse_observations(
            data.read("weather_responses"), data.read("corridors")
        ),
    )
    return mark_alerted(result.risk, result.alerts)


def risk_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores before and after ingesting the landed files, without recreating the view."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    landing = create_scratch_folder(spark)
    # A streaming sink table only accepts rows from its own stream, so union in the history too.
    stream = data.stream("weather_readings").unionByName(
        stream_landed_readings(spark, landing)
    )
    with alongside(start_ingest(stream, warehouse)):
        warehouse.replace(tables.ROAD_PRIORS, data.priors())
    scores_before = materialize(
        publish_risk_view(warehouse).select(
            "corridor",
            F.col("ts").alias("ts_before"),
            F.col("risk_score").alias("score_before"),
        )
    )

    restore_files(data.read("weather_files"), landing)
    ingest_readings(warehouse, stream)
    comparison = warehouse.table(tables.CORRIDOR_RISK).join(
        scores_before, "corridor", "left"
    )
    return comparison.select(
        "corridor",
        "road",
        "ts_before",
        "score_before",
        "ts",
        "risk_score",
        (F.col("risk_score") - F.col("score_before")).alias("score_change"),
    )

"""Risk views and the end-to-end pipeline from input files to alerts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lanecast import tables
from lanecast.jobs.enrichment import make_caching_model_enricher
from lanecast.jobs.history import refresh_history
from lanecast.jobs.weather import start_landing_streams
from lanecast.operators.alerts import generate_alerts
from lanecast.operators.incidents import Enricher
from lanecast.operators.inference import TextModel
from lanecast.operators.matching import Match
from lanecast.operators.risk import corridor_risk_sql, score_latest_sql
from lanecast.rules import DEFAULT_SCORING, ScoreRules
from lanecast.sources.landing import land_readings
from lanecast.sources.storage import materialize
from lanecast.sources.warehouse import Warehouse
from lanecast.streaming.control import RunMode, alongside

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The scores and alerts at the end of a run, and the row count of each stage."""

    risk: DataFrame
    alerts: DataFrame
    row_counts: dict[str, int]


def publish_risk_view(
    warehouse: Warehouse,
    readings_table: str = tables.WEATHER_LIVE,
    rules: ScoreRules = DEFAULT_SCORING,
    match_mode: Match = "contains",
    keep_unmatched: bool = False,
) -> DataFrame:
    """Create the risk view over the readings and priors tables. Each read recomputes the scores."""
    readings_name = warehouse.qualified(readings_table)
    priors_name = warehouse.qualified(tables.ROAD_PRIORS)
    query = corridor_risk_sql(
        readings_name, priors_name, rules, match_mode, keep_unmatched
    )
    return warehouse.publish_view(
        tables.CORRIDOR_RISK, query, [readings_table, tables.ROAD_PRIORS]
    )


def publish_serving_view(
    warehouse: Warehouse, rules: ScoreRules = DEFAULT_SCORING
) -> DataFrame:
    """Publish the same scores over the latest readings, so read cost does not grow with history."""
    source_tables = [tables.WEATHER_LATEST, tables.ROAD_PRIORS]
    query = score_latest_sql(*map(warehouse.qualified, source_tables), rules)
    return warehouse.publish_view(tables.CURRENT_RISK, query, source_tables)


def run_application(
    warehouse: Warehouse,
    csv_folder: str,
    landing_folder: str,
    checkpoint: str | None = None,
    new_readings: DataFrame | None = None,
    model: TextModel | None = None,
    enricher: Enricher | None = None,
    max_files_per_batch: int | None = None,
) -> RunResult:
    """Rebuild the history, land and ingest readings, publish the risk views and generate alerts.

    If given, ``model`` generates the alert text and enriches the incidents, unless an ``enricher``
    (such as one from saved classifiers) is provided. Otherwise the offline rules are used. The same
    ``new_readings`` are landed only once, so reruns are idempotent. The streams are stopped before
    this function returns or raises.
    """
    if new_readings is not None:
        land_readings(new_readings, landing_folder)
    enricher = enricher or make_caching_model_enricher(warehouse, model)
    mode = RunMode(checkpoint=checkpoint, max_files_per_batch=max_files_per_batch)
    with alongside(*start_landing_streams(warehouse, landing_folder, mode)):
        row_counts = refresh_history(warehouse, csv_folder, enricher)
    row_counts[tables.WEATHER_LIVE] = warehouse.report_rows(tables.WEATHER_LIVE)
    publish_risk_view(warehouse)
    # Materialize the view once and reuse it for the count, the alerts and the caller.
    risk_df = materialize(publish_serving_view(warehouse))
    row_counts[tables.CORRIDOR_RISK] = risk_df.count()
    log.info("Rows after each stage: %s", row_counts)
    return RunResult(risk_df, generate_alerts(risk_df, model), row_counts)

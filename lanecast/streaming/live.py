"""Streams that maintain the latest reading, risk score and alert for each corridor."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanecast import tables
from lanecast.functions.scoring import risk_score_sql
from lanecast.operators.alerts import generate_alerts, mark_alerted
from lanecast.operators.inference import TextModel
from lanecast.operators.matching import best_match
from lanecast.operators.readings import LATEST_READING_EXPR, latest_readings
from lanecast.rules import DEFAULT_SCORING, ScoreRules
from lanecast.schemas import MEASUREMENTS
from lanecast.sources.buckets import BucketedTable
from lanecast.sources.storage import materialize, scratch_scope
from lanecast.sources.warehouse import Warehouse
from lanecast.streaming.control import AVAILABLE_NOW, RunMode, configure_writer

_PAIRING = ("road", "incident_count", "avg_duration_min")


def upsert_latest(warehouse: Warehouse, readings: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch into the latest readings table. A replayed batch is a no-op."""
    incoming_df = readings.filter(F.col("corridor").isNotNull()).select(
        "corridor", "ts", *MEASUREMENTS, F.lit(1).cast("bigint").alias("readings_seen")
    )

    def merge_latest(existing_df: DataFrame | None) -> DataFrame:
        combined_df = (
            incoming_df if existing_df is None else incoming_df.unionByName(existing_df)
        )
        latest_df = combined_df.groupBy("corridor").agg(
            F.expr(LATEST_READING_EXPR).alias("newest"),
            F.sum("readings_seen").alias("readings_seen"),
        )
        return latest_df.select("corridor", "newest.*", "readings_seen")

    warehouse.update(tables.WEATHER_LATEST, merge_latest, batch_id)


def start_latest_readings(
    readings: DataFrame, warehouse: Warehouse, mode: RunMode = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain a table of the latest reading per corridor, so that scoring avoids a full scan."""
    projected_df = readings.select("corridor", "ts", *MEASUREMENTS)
    writer = projected_df.writeStream.foreachBatch(partial(upsert_latest, warehouse))
    return configure_writer(writer, warehouse, tables.WEATHER_LATEST, mode).start()


def _match_latest_readings_to_roads(
    incoming_df: DataFrame, existing_df: DataFrame, priors: DataFrame
) -> DataFrame:
    """Return each corridor's latest reading and road. Matching runs only for new corridors."""
    existing_matches_df = existing_df.withColumn("pairing", F.struct(*_PAIRING))
    merged_df = materialize(
        existing_matches_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("corridor")
        .agg(
            F.expr(LATEST_READING_EXPR).alias("newest"),
            F.max("pairing").alias("pairing"),
        )
    )
    known_corridors_df = merged_df.filter("pairing IS NOT NULL").select(
        "corridor", "newest.*", "pairing.*"
    )
    new_corridors_df = merged_df.filter("pairing IS NULL").select(
        "corridor", "newest.*"
    )
    if new_corridors_df.isEmpty():
        return known_corridors_df
    return known_corridors_df.unionByName(
        best_match(new_corridors_df, priors, keep_unmatched=True)
    )


def upsert_live_scores(
    warehouse: Warehouse,
    readings: DataFrame,
    batch_id: int,
    rules: ScoreRules = DEFAULT_SCORING,
) -> DataFrame:
    """Upsert a micro-batch into the live scores and return them. A replayed batch is a no-op.

    Only buckets containing the batch's corridors are rewritten, and existing road matches are
    reused. If the priors or the rules have changed, all corridors are rematched and rescored.
    """
    # Switch sessions: a micro-batch uses its stream's session, where SQL cannot resolve the priors.
    incoming_df = materialize(latest_readings(readings), session=warehouse.spark)
    # Read the version before the priors: at worst it is stale, which costs one extra full recompute.
    fingerprint = f"{warehouse.version(tables.ROAD_PRIORS)} {rules}"
    priors = warehouse.table(tables.ROAD_PRIORS)
    scores_version = warehouse.version(tables.LIVE_SCORES)

    def compute_scores(existing_df: DataFrame | None) -> DataFrame:
        if existing_df is None:
            matched_df = best_match(incoming_df, priors, keep_unmatched=True)
        elif scores_version.note == fingerprint:
            matched_df = _match_latest_readings_to_roads(
                incoming_df, existing_df, priors
            )
        else:
            latest_df = latest_readings(
                incoming_df.union(existing_df.select(incoming_df.columns))
            )
            matched_df = best_match(latest_df, priors, keep_unmatched=True)
        score = F.expr(risk_score_sql(rules)).alias("risk_score")
        return matched_df.select(
            "corridor", "road", "ts", *MEASUREMENTS, *_PAIRING[1:], score
        )

    table = BucketedTable(warehouse, tables.LIVE_SCORES, "corridor")
    return table.merge(incoming_df, compute_scores, batch_id, fingerprint).filter(
        "road IS NOT NULL"
    )


def _publish_live_risk(warehouse: Warehouse) -> None:
    if not warehouse.in_catalog(tables.LIVE_RISK):
        view_sql = f"SELECT * FROM {warehouse.qualified(tables.LIVE_SCORES)} WHERE road IS NOT NULL"
        warehouse.publish_view(tables.LIVE_RISK, view_sql, [tables.LIVE_SCORES])


def start_live_risk(
    readings: DataFrame,
    warehouse: Warehouse,
    mode: RunMode = AVAILABLE_NOW,
    rules: ScoreRules = DEFAULT_SCORING,
    model: TextModel | None = None,
) -> StreamingQuery:
    """Refresh the stored scores and alerts whenever readings arrive.

    Each batch reads the latest committed priors, so a history refresh needs no restart and cannot
    affect a running batch. Model outages are logged, and alerts fall back to the template.
    """

    def refresh_scores_and_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            risk_df = upsert_live_scores(warehouse, batch_df, batch_id, rules)
            _publish_live_risk(warehouse)
            build_alerts = partial(generate_alerts, risk_df, model, must_answer=False)
            warehouse.update(tables.LIVE_ALERTS, lambda _: build_alerts(), batch_id)

    writer = readings.select("corridor", "ts", *MEASUREMENTS).writeStream.foreachBatch(
        refresh_scores_and_alerts
    )
    return configure_writer(writer, warehouse, tables.LIVE_SCORES, mode).start()


def read_live_risk(warehouse: Warehouse) -> DataFrame:
    """Return the latest scores written by :func:`start_live_risk`, with an ``alerted`` flag."""
    _publish_live_risk(warehouse)
    return mark_alerted(
        warehouse.table(tables.LIVE_RISK), warehouse.table(tables.LIVE_ALERTS)
    )

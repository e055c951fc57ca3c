"""The monitoring loop: fetch, land, ingest, score and alert on each poll."""

import time
from collections.abc import Callable
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast import tables
from lanecast.jobs.polling import poll_weather
from lanecast.jobs.weather import start_landing_streams
from lanecast.operators.alerts import generate_alerts
from lanecast.operators.inference import TextModel
from lanecast.operators.risk import score_latest
from lanecast.sources import versions
from lanecast.sources.storage import scratch_scope
from lanecast.sources.warehouse import Warehouse
from lanecast.sources.weather_service import Transport
from lanecast.streaming.control import await_streams


def _record_scores(warehouse: Warehouse, poll_id: int, model: TextModel | None) -> None:
    def append_poll_rows(table: str, df: DataFrame) -> DataFrame:
        poll_rows = df.withColumn("poll_id", F.lit(poll_id).cast("bigint"))
        return warehouse.accumulate(table, poll_rows, poll_id).filter(
            F.col("poll_id") == poll_id
        )

    latest_readings, priors = map(
        warehouse.table, (tables.WEATHER_LATEST, tables.ROAD_PRIORS)
    )
    scores = append_poll_rows(tables.POLL_SCORES, score_latest(latest_readings, priors))
    append_poll_rows(
        tables.POLL_ALERTS, generate_alerts(scores, model, must_answer=False)
    )


def run_monitoring(
    warehouse: Warehouse,
    get_corridors: Callable[[int], DataFrame],
    transport: Transport,
    landing_folder: str,
    max_polls: int | None = None,
    poll_interval: timedelta = timedelta(seconds=30),
    model: TextModel | None = None,
) -> None:
    """Poll until the namespace has recorded ``max_polls`` polls, or indefinitely if it is None.

    ``get_corridors`` returns the corridors for a poll id, so the list can change between polls.
    After each poll, the new files are ingested, and all scores and the top alerts are appended to
    their tables. Each step is recorded under the poll id and skipped if already committed, so an
    interrupted run resumes without data loss or duplicates. No stream is left running between
    polls or after the last one.
    """
    first_poll_id = versions.next_version_number(warehouse.version(tables.POLL_ALERTS))
    for poll_id in (
        count(first_poll_id) if max_polls is None else range(first_poll_id, max_polls)
    ):
        if poll_id > first_poll_id:
            time.sleep(poll_interval.total_seconds())
        with scratch_scope(warehouse.spark):
            corridors = get_corridors(poll_id)
            poll_weather(
                warehouse, corridors, transport, landing_folder, poll_id=poll_id
            )
            await_streams(*start_landing_streams(warehouse, landing_folder))
            _record_scores(warehouse, poll_id, model)


def build_monitoring_report(warehouse: Warehouse) -> DataFrame:
    """Return the request outcome, risk score and alert flag for each poll and corridor."""
    join_keys = ["poll_id", "corridor"]
    requests = warehouse.table(tables.POLL_REQUESTS).select(
        *join_keys, "outcome", "error"
    )
    scores = warehouse.table(tables.POLL_SCORES).select(*join_keys, "ts", "risk_score")
    alerts = warehouse.table(tables.POLL_ALERTS).select(
        *join_keys, F.lit(True).alias("alerted")
    )
    return (
        requests.join(scores, join_keys, "left")
        .join(alerts, join_keys, "left")
        .fillna({"alerted": False})
    )

"""Poll the weather service, once or on a streaming trigger, and record every request."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanecast import tables
from lanecast.operators.readings import flatten_responses
from lanecast.sources import versions
from lanecast.sources.landing import land_readings
from lanecast.sources.warehouse import Warehouse
from lanecast.sources.weather_service import Transport, fetch_responses
from lanecast.streaming.control import RunMode, configure_writer

log = logging.getLogger(__name__)


def _to_request_records(responses: DataFrame, poll_id: int) -> DataFrame:
    no_conditions_error = F.lit("the answer holds no current conditions")
    outcome = F.when(F.col("usable"), "landed").when(F.isnull("body"), "no_answer")
    audit_columns = {
        "poll_id": F.lit(poll_id).cast("bigint"),
        "request_id": F.xxhash64(F.lit(poll_id), "corridor"),
        "outcome": outcome.otherwise("bad_answer"),
        "error": F.when(~F.col("usable"), F.coalesce("error", no_conditions_error)),
    }
    return flatten_responses(responses).withColumns(audit_columns).drop("usable")


def _land_last_poll(warehouse: Warehouse, landing_folder: str) -> None:
    if version := warehouse.version(tables.POLL_REQUESTS):
        requests = warehouse.read_parts(
            tables.POLL_REQUESTS, version, version.parts[-1:]
        )
        readings = requests.filter(F.col("poll_id") == version.number).filter(
            "outcome = 'landed'"
        )
        land_readings(readings, landing_folder, batch=version.parts[-1])


def poll_weather(
    warehouse: Warehouse,
    corridors: DataFrame,
    transport: Transport,
    landing_folder: str,
    num_tasks: int | None = None,
    poll_id: int | None = None,
) -> DataFrame:
    """Fetch the weather for each corridor once and write the readings to the landing folder.

    Each request is first appended to the ``poll_requests`` table with its response, ``outcome``
    and ``error``, so downstream steps never call the service again and feed health can be audited
    later. Poll ids start at 0. An already recorded ``poll_id`` is not polled again, and a poll
    that was interrupted before landing its readings is completed by the next one.

    Corridors without a usable response are skipped and do not affect the others. Returns each
    skipped ``corridor`` with its ``error``.
    """
    _land_last_poll(warehouse, landing_folder)
    if poll_id is None:
        poll_id = versions.next_version_number(warehouse.version(tables.POLL_REQUESTS))
    requests = _to_request_records(
        fetch_responses(corridors, transport, num_tasks), poll_id
    )
    request_log = warehouse.accumulate(tables.POLL_REQUESTS, requests, poll_id)
    _land_last_poll(warehouse, landing_folder)
    skipped = request_log.filter(
        (F.col("poll_id") == poll_id) & (F.col("outcome") != "landed")
    )
    if log.isEnabledFor(logging.INFO):
        table = warehouse.qualified(tables.POLL_REQUESTS)
        log.info(
            "Poll %d skipped %d corridors; see %s", poll_id, skipped.count(), table
        )
    return skipped.select("corridor", "http_status", "error")


def start_polling(
    warehouse: Warehouse,
    corridors: DataFrame,
    transport: Transport,
    landing_folder: str,
    poll_interval: timedelta = timedelta(seconds=30),
) -> StreamingQuery:
    """Start a streaming query in the namespace that polls every ``poll_interval`` until stopped."""

    def run_poll(batch_df: DataFrame, batch_id: int) -> None:
        poll_weather(warehouse, corridors, transport, landing_folder)

    rate_stream = warehouse.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    return configure_writer(
        rate_stream.writeStream.foreachBatch(run_poll),
        warehouse,
        "polls",
        RunMode(poll_interval),
    ).start()

"""Streams that ingest, deduplicate and quarantine weather readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanecast import tables
from lanecast.functions.times import reading_time
from lanecast.operators.rows import null_safe_anti_join, filter_no_pushdown
from lanecast.schemas import READING_COLUMNS
from lanecast.sources import storage
from lanecast.sources.warehouse import Warehouse
from lanecast.streaming.control import AVAILABLE_NOW, RunMode, configure_writer
from lanecast.streaming.merging import cached, build_day_partition_filter


def _start_append_stream(
    df: DataFrame, warehouse: Warehouse, table: str, mode: RunMode
) -> StreamingQuery:
    storage.make_folder(warehouse.spark, warehouse.folder(table))
    return configure_writer(df.writeStream, warehouse, table, mode).toTable(
        warehouse.qualified(table),
        warehouse.table_format,
        "append",
        path=warehouse.folder(table),
    )


def start_ingest(
    readings: DataFrame, warehouse: Warehouse, mode: RunMode = AVAILABLE_NOW
) -> StreamingQuery:
    """Append a stream of raw readings to the readings table, including late and duplicate rows."""
    return _start_append_stream(readings, warehouse, tables.WEATHER_LIVE, mode)


def _add_day_column(readings: DataFrame) -> DataFrame:
    return readings.select(*READING_COLUMNS, F.to_date(reading_time("ts")).alias("day"))


def start_deduplication(
    readings: DataFrame, warehouse: Warehouse, mode: RunMode = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate and append the readings that have a corridor and a valid timestamp.

    Duplicates share a timestamp, so each batch is anti-joined only against the day partitions it
    touches, however late it arrives. The anti-join also makes the write idempotent when a batch is
    replayed.
    """
    table = tables.WEATHER_CLEAN

    def append_new_readings(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = warehouse.stored_so_far(table, batch_df.schema)
        if existing_df is None:
            warehouse.append(table, batch_df.distinct(), "day")
            return
        with cached(batch_df.distinct()) as incoming_df:
            warehouse.append(
                table,
                null_safe_anti_join(
                    incoming_df,
                    existing_df.filter(build_day_partition_filter(incoming_df)),
                ),
                "day",
            )

    valid_df = filter_no_pushdown(
        _add_day_column(readings), F.isnotnull("corridor") & F.isnotnull("day")
    )
    return configure_writer(
        valid_df.writeStream.foreachBatch(append_new_readings), warehouse, table, mode
    ).start()


def start_quarantine(
    readings: DataFrame, warehouse: Warehouse, mode: RunMode = AVAILABLE_NOW
) -> StreamingQuery:
    """Quarantine the invalid rows that :func:`start_deduplication` drops, each with a ``reason``."""
    reason = F.when(F.isnull("corridor"), "missing_corridor").when(
        F.isnull("day"), "bad_ts"
    )
    flagged_df = _add_day_column(readings).select(
        *READING_COLUMNS, reason.alias("reason")
    )
    return _start_append_stream(
        flagged_df.filter("reason IS NOT NULL"),
        warehouse,
        tables.READING_QUARANTINE,
        mode,
    )

"""Utilities to configure, await and stop the streaming queries of a namespace."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lanecast.sources import storage
from lanecast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunMode:
    """Trigger, checkpoint and batch size settings for a stream.

    ``every`` is the trigger interval; if None, the stream processes the available data and stops.
    ``checkpoint`` defaults to a path in the namespace's folder. ``max_files_per_batch`` limits the
    micro-batch size for jobs that read the landing folder directly.
    """

    every: timedelta | None = None
    checkpoint: str | None = None
    max_files_per_batch: int | None = None


AVAILABLE_NOW = RunMode()


def configure_writer(
    writer: DataStreamWriter, warehouse: Warehouse, table: str, mode: RunMode
) -> DataStreamWriter:
    """Set the query name, checkpoint location and trigger of the stream that writes to ``table``.

    Raises ValueError if the table exists but the checkpoint is new, because batch IDs would restart
    at 0 and cause rows to be skipped or duplicated.
    """
    checkpoint = mode.checkpoint or f"{warehouse.location}/_checkpoints/{table}"
    if warehouse.has_table(table) and not storage.exists(
        warehouse.spark, f"{checkpoint}/metadata"
    ):
        raise ValueError(
            f"{warehouse.qualified(table)} was not filled from the checkpoint {checkpoint}."
        )
    if mode.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{mode.every.total_seconds()} seconds")
    return writer.queryName(warehouse.qualified(table)).option(
        "checkpointLocation", checkpoint
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def alongside(*queries: StreamingQuery) -> Iterator[None]:
    """Run a block concurrently with the queries, then await them. Stop them if the block raises."""
    try:
        yield
        await_streams(*queries)
    finally:
        for query in queries:
            query.stop()


def stop_streams(warehouse: Warehouse) -> list[str]:
    """Stop only the queries that write to this namespace, and return their names."""
    namespace_queries = [
        query
        for query in warehouse.spark.streams.active
        if (query.name or "").rpartition(".")[0] == warehouse.namespace
    ]
    for query in namespace_queries:
        query.stop()
    return [query.name for query in namespace_queries]

"""Streaming ingestion of incident export files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanecast.jobs.merges import update_priors, upsert_incidents
from lanecast.operators.incidents import Enricher, enrich_by_rules
from lanecast.sources.incident_csv import (
    FILES_PER_READ,
    stage_exports,
    materialize_listing,
    stream_export_paths,
)
from lanecast.sources.storage import scratch_scope
from lanecast.sources.warehouse import Warehouse
from lanecast.streaming.control import AVAILABLE_NOW, RunMode, configure_writer

_STREAM_NAME = "incident_exports"


def start_export_merges(
    warehouse: Warehouse,
    csv_folder: str,
    mode: RunMode = AVAILABLE_NOW,
    enricher: Enricher = enrich_by_rules,
) -> StreamingQuery:
    """Upsert each new export into the current incidents and update the road priors.

    The history must already be built with the same ``enricher``. Both merges are idempotent, so a
    replayed batch, a lost checkpoint or a file already in the history has no effect. Move files
    into the folder only once they are fully written.

    By default a batch takes all pending files, because each merge rewrites the aggregates and every
    affected bucket. ``mode.max_files_per_batch`` commits more often, paying that cost per batch.
    """
    spark = warehouse.spark

    def merge_batch(files_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            staged_df = stage_exports(
                materialize_listing(spark, files_df), FILES_PER_READ
            )
            if staged_df is not None:
                update_priors(warehouse, staged_df, enricher)
                upsert_incidents(warehouse, staged_df)

    paths_df = stream_export_paths(spark, csv_folder, mode.max_files_per_batch)
    return configure_writer(
        paths_df.writeStream.foreachBatch(merge_batch), warehouse, _STREAM_NAME, mode
    ).start()

"""Incident history pipeline: from CSV exports through typed and enriched tables to road priors."""

from pyspark.sql import DataFrame

from lanecast import tables
from lanecast.jobs.merges import rebuild_priors
from lanecast.operators.incident_quality import find_invalid_incidents, summarize_checks
from lanecast.operators.incidents import (
    Enricher,
    classify_by_keywords,
    enrich_by_rules,
    enrich_incidents,
    parse_incident_times,
)
from lanecast.operators.priors import road_priors
from lanecast.sources.folders import source_file_name
from lanecast.sources.incident_csv import read_incident_csv
from lanecast.sources.storage import scratch_scope
from lanecast.sources.warehouse import Warehouse


def _overwrite_table(warehouse: Warehouse, table: str, df: DataFrame) -> int:
    warehouse.replace(table, df)
    return warehouse.report_rows(table)


def store_raw(warehouse: Warehouse, csv_folder: str) -> int:
    """Overwrite the raw table and return its row count.

    The table contains all CSV columns as strings, plus ``source_file``.
    """
    csv_df = read_incident_csv(warehouse.spark, csv_folder)
    raw_df = csv_df.withColumn("source_file", source_file_name())
    return _overwrite_table(warehouse, tables.INCIDENTS_RAW, raw_df)


def store_typed(warehouse: Warehouse, raw_df: DataFrame) -> int:
    """Overwrite the typed table and return its row count. Unparsed values stay in the raw table."""
    return _overwrite_table(
        warehouse, tables.INCIDENTS_TYPED, parse_incident_times(raw_df)
    )


def store_enriched(
    warehouse: Warehouse,
    typed_df: DataFrame,
    enricher: Enricher = enrich_by_rules,
    fallback: bool = False,
) -> int:
    """Overwrite the enriched table and return its row count.

    With ``fallback`` enabled, the table instead contains every typed row, even those without a
    description, with a keyword category and no extracted fields.
    """
    with scratch_scope(warehouse.spark):
        enriched_df = (
            classify_by_keywords(typed_df)
            if fallback
            else enrich_incidents(typed_df, enricher)
        )
        return _overwrite_table(warehouse, tables.INCIDENTS_ENRICHED, enriched_df)


def store_priors(warehouse: Warehouse, enriched_df: DataFrame) -> int:
    """Overwrite the priors table and return its row count."""
    return _overwrite_table(warehouse, tables.ROAD_PRIORS, road_priors(enriched_df))


def refresh_history(
    warehouse: Warehouse,
    csv_folder: str,
    enricher: Enricher = enrich_by_rules,
    fallback: bool = False,
) -> dict[str, int]:
    """Rebuild the four history tables in dependency order and return their row counts.

    No stage reads the table it writes, so rerunning after an interruption is idempotent. The priors
    are stored with the partial aggregates and file names that incremental updates resume from.
    """
    read_table = warehouse.table
    row_counts = {
        tables.INCIDENTS_RAW: store_raw(warehouse, csv_folder),
        tables.INCIDENTS_TYPED: store_typed(
            warehouse, read_table(tables.INCIDENTS_RAW)
        ),
        tables.INCIDENTS_ENRICHED: store_enriched(
            warehouse, read_table(tables.INCIDENTS_TYPED), enricher, fallback
        ),
    }
    rebuild_priors(
        warehouse,
        read_table(tables.INCIDENTS_ENRICHED),
        read_table(tables.INCIDENTS_RAW),
    )
    return row_counts | {tables.ROAD_PRIORS: warehouse.report_rows(tables.ROAD_PRIORS)}


def validate_incidents(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Quarantine raw rows that fail a data quality check and return the failure count per check."""
    quarantined_df = warehouse.replace(
        tables.INCIDENT_QUARANTINE, find_invalid_incidents(raw_df)
    )
    return summarize_checks(quarantined_df, raw_df)

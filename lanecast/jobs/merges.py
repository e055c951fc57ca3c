"""Incremental merges of new incident exports, without reprocessing the full history."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast import tables
from lanecast.functions.text import extracted_fields
from lanecast.functions.times import parse_incident_time
from lanecast.operators.incidents import (
    Enricher,
    classify_by_keywords,
    enrich_by_rules,
    enrich_incidents,
    parse_incident_times,
)
from lanecast.operators.priors import (
    PARTIAL_AGG_COLUMNS,
    PARTIAL_AGG_KEYS,
    priors_from_partial_aggs,
    preaggregate_incidents,
)
from lanecast.operators.ranking import first_per_key
from lanecast.operators.rows import null_safe_anti_join, filter_no_pushdown
from lanecast.operators.skew import lookup
from lanecast.schemas import INCIDENT_COLUMNS
from lanecast.sources.buckets import BucketedTable
from lanecast.sources.incident_csv import (
    FILES_PER_READ,
    stage_exports,
    list_new_exports,
)
from lanecast.sources.storage import materialize, scratch_scope
from lanecast.sources.warehouse import BUCKET_COLUMN, Warehouse

# Adds `incident_category` to distinct descriptions; null if a description cannot be classified.
Classifier = Callable[[DataFrame], DataFrame]


def _priors_from_state(state: DataFrame) -> DataFrame:
    return priors_from_partial_aggs(
        state.filter(F.col("source_file").isNull()).drop("source_file")
    )


def _commit_road_aggregates(
    warehouse: Warehouse, aggregates: DataFrame, files: DataFrame
) -> DataFrame:
    """Commit the aggregates along with one row per processed file, then publish the priors."""
    file_names = files.select("source_file").distinct()
    state = aggregates.unionByName(file_names, allowMissingColumns=True)
    return _publish_priors(warehouse, warehouse.replace(tables.ROAD_TALLIES, state))


def _publish_priors(warehouse: Warehouse, state: DataFrame) -> DataFrame:
    priors = _priors_from_state(state)
    warehouse.replace(tables.ROAD_PRIORS, priors.drop("added_count"))
    return priors


def _read_road_aggregates(warehouse: Warehouse) -> DataFrame:
    if warehouse.version(tables.ROAD_TALLIES) is None:
        raise ValueError(
            "There are no tallies to add to yet; refresh the history first."
        )
    return warehouse.table(tables.ROAD_TALLIES)


def _read_processed_files(warehouse: Warehouse) -> DataFrame:
    return _read_road_aggregates(warehouse).select("source_file").dropna()


def _merge_road_aggregates(
    warehouse: Warehouse, raw_incidents: DataFrame, files: DataFrame, enricher: Enricher
) -> DataFrame:
    new_aggregates = preaggregate_incidents(
        enrich_incidents(parse_incident_times(raw_incidents), enricher)
    )
    aggregates = (
        _read_road_aggregates(warehouse)
        .filter(F.col("source_file").isNull())
        .drop("source_file")
        .unionByName(new_aggregates.withColumn("added_count", F.col("incidents")))
        .groupBy(*PARTIAL_AGG_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in (*PARTIAL_AGG_COLUMNS, "added_count"))
        )
    )
    processed_files = _read_processed_files(warehouse).union(
        files.select("source_file")
    )
    return _commit_road_aggregates(warehouse, aggregates, processed_files)


def rebuild_priors(
    warehouse: Warehouse, enriched: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Rebuild the priors from the full history and store the aggregates for incremental updates.

    Each ``source_file`` in ``files`` is marked as processed, so later updates skip it.
    """
    aggregates = preaggregate_incidents(enriched).withColumn(
        "added_count", F.lit(0).cast("bigint")
    )
    if files is None:
        files = enriched.select(F.lit("").alias("source_file")).limit(0)
    return _commit_road_aggregates(warehouse, aggregates, files)


def seed_priors(warehouse: Warehouse, raw_incidents: DataFrame) -> DataFrame:
    """Run :func:`rebuild_priors` on raw incidents, using keyword-based categories."""
    return rebuild_priors(
        warehouse, enrich_incidents(parse_incident_times(raw_incidents))
    )


def update_priors(
    warehouse: Warehouse, exports: DataFrame, enricher: Enricher = enrich_by_rules
) -> DataFrame:
    """Merge records from unprocessed export files into the priors and return the priors.

    ``added_count`` is the number of incidents added per road since the last rebuild. Counts and
    file names are committed atomically, so a resubmitted file is counted exactly once, no matter
    where an earlier run was interrupted. Use the same enricher that built the history.
    """
    with scratch_scope(warehouse.spark):
        processed_files = _read_processed_files(warehouse)
        new_records = materialize(
            lookup(exports, processed_files, ["source_file"], "left_anti")
        )
        return _merge_road_aggregates(warehouse, new_records, new_records, enricher)


def ingest_new_exports(
    warehouse: Warehouse,
    csv_folder: str,
    enricher: Enricher = enrich_by_rules,
    files_per_step: int = FILES_PER_READ,
) -> DataFrame:
    """Like :func:`update_priors`, but for a folder. Processed files are never opened.

    New files are read in batches of ``files_per_step`` and committed together, so the aggregates
    are rewritten only once regardless of the backlog size.
    """
    with scratch_scope(warehouse.spark):
        new_files = list_new_exports(csv_folder, _read_processed_files(warehouse))
        if (records := stage_exports(new_files, files_per_step)) is not None:
            return _merge_road_aggregates(warehouse, records, new_files, enricher)
    # Republish even without new files: an earlier run may have committed only the aggregates.
    return _publish_priors(warehouse, _read_road_aggregates(warehouse))


def upsert_incidents(
    warehouse: Warehouse, records: DataFrame, buckets: int = 32
) -> DataFrame:
    """Upsert raw records into the current incidents table (one row per incident) and return it.

    Conflicts are resolved by greatest ``source_file`` (nulls last), then latest end time, then
    greatest text values. This is a total order, so merges are idempotent and order-independent.
    Records without an id replace their source file's rows in the reject table.

    The first merge distributes the ids over ``buckets`` buckets; aim for a few gigabytes each.
    Later merges read and rewrite only the buckets that the incoming ids belong to.
    """
    if "source_file" not in records.columns:
        records = records.withColumn("source_file", F.lit(None).cast("string"))
    records = records.select(*INCIDENT_COLUMNS, "source_file")
    valid_records = records.filter(F.col("incident_id").isNotNull())
    rejected_records = records.filter(F.col("incident_id").isNull())
    latest_first = [
        F.desc("source_file"),
        parse_incident_time("end_time").desc(),
        *(F.desc(name) for name in INCIDENT_COLUMNS[1:]),
    ]

    def merge_rejects(existing: DataFrame | None) -> DataFrame:
        if existing is None:
            return rejected_records
        source_files = rejected_records.select(
            F.col("source_file").alias("offered")
        ).distinct()
        same_source = F.col("source_file").eqNullSafe(F.col("offered"))
        return existing.join(source_files, same_source, "left_anti").unionByName(
            rejected_records
        )

    def build_candidates(existing: DataFrame | None) -> DataFrame:
        updates = first_per_key(valid_records, ["incident_id"], latest_first)
        return updates if existing is None else existing.unionByName(updates)

    def deduplicate_by_bucket(df: DataFrame) -> DataFrame:
        # Deduplication and the bucket write share one shuffle and sort. Each id has at most two
        # candidates, so the range partitions stay balanced however often an id was reported.
        keys = [BUCKET_COLUMN, "incident_id"]
        return first_per_key(df.repartitionByRange(*keys), keys, latest_first)

    BucketedTable(warehouse, tables.INCIDENT_REJECTS, "source_file").merge(
        rejected_records, merge_rejects
    )
    table = BucketedTable(warehouse, tables.INCIDENTS_CURRENT, "incident_id", buckets)
    if warehouse.version(table.name) is None:
        return table.merge(valid_records, build_candidates)
    return table.merge(valid_records, build_candidates, gather=deduplicate_by_bucket)


def _distinct_descriptions(df: DataFrame) -> DataFrame:
    return df.select("description").filter(F.col("description").isNotNull()).distinct()


def extend_cache(
    warehouse: Warehouse,
    df: DataFrame,
    load: str,
    classifier: Classifier = classify_by_keywords,
) -> DataFrame:
    """Classify uncached descriptions, append them to the cache and return the cache.

    New entries are tagged with ``load``; existing entries are never updated. Descriptions that the
    classifier could not label are not cached, so the next run retries them.
    """
    descriptions = _distinct_descriptions(df)
    cache = warehouse.stored_so_far(tables.DESCRIPTION_CACHE, descriptions.schema)
    cache_misses = (
        descriptions if cache is None else null_safe_anti_join(descriptions, cache)
    )
    labelled = filter_no_pushdown(
        classifier(cache_misses), F.col("incident_category").isNotNull()
    )
    entries = labelled.select(
        "description", "incident_category", F.lit(load).alias("load")
    )
    warehouse.append(tables.DESCRIPTION_CACHE, entries)
    return warehouse.table(tables.DESCRIPTION_CACHE)


def caching_enricher(
    warehouse: Warehouse, load: str, classifier: Classifier = classify_by_keywords
) -> Enricher:
    """Return an enricher that caches new descriptions, then looks up categories in the cache."""

    def enrich(df: DataFrame) -> DataFrame:
        descriptions = materialize(_distinct_descriptions(df))
        cache = extend_cache(warehouse, descriptions, load, classifier)
        matching_entries = cache.join(descriptions, "description", "left_semi").drop(
            "load"
        )
        return lookup(df, matching_entries, ["description"], "left").select(
            *df.columns,
            "incident_category",
            extracted_fields("description").alias("extracted_fields"),
        )

    return enrich

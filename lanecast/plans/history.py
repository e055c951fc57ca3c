"""Queries that load, parse, enrich and aggregate the incident history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast import tables
from lanecast.functions.text import extracted_fields
from lanecast.jobs import history, merges
from lanecast.jobs.enrichment import make_caching_model_enricher, store_text_enrichment
from lanecast.models.hosted import HostedModel
from lanecast.models.literal import literal_model
from lanecast.operators.descriptions import classify_by_whole_words, count_descriptions
from lanecast.operators.incidents import (
    classify_by_keywords,
    enrich_incidents,
    flatten_extracted_fields,
    parse_incident_times,
)
from lanecast.operators.priors import pooled_priors
from lanecast.operators.road_names import alias_groups
from lanecast.operators.text_tasks import TextTask
from lanecast.plans.dataset import Dataset
from lanecast.schemas import INCIDENT_COLUMNS
from lanecast.sources.storage import materialize
from lanecast.sources.warehouse import Warehouse
from lanecast.sql_functions import register_functions

# Tasks keyed by incident column: lane status and location, and weather type.
_CUSTOM_TASKS = {
    "description": TextTask(
        ["closed", "blocked", "shoulder", "open", "unstated"], fields=["exit", "near"]
    ),
    "weather": TextTask(["snow", "rain", "fog", "other"]),
}

_DESCRIPTION_PROFILE = """
    SELECT incident_category, fields.road AS extracted_road,
           fields.direction AS extracted_direction, fields.severity AS extracted_severity,
           fields.involves_emergency_vehicles, count(*) AS n
    FROM (
        SELECT classify_incident(description) AS incident_category,
               extract_incident_fields(description) AS fields
        FROM {incidents}
    )
    GROUP BY ALL"""


def incident_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV exports into the raw table as string columns and return its rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history.store_raw(warehouse, data.restored("incident_files"))
    return warehouse.table(tables.INCIDENTS_RAW).select(*INCIDENT_COLUMNS)


def incidents_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the incident history with parsed timestamps, duration, start hour and weekday."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history.store_typed(warehouse, data.read("incidents"))
    return warehouse.table(tables.INCIDENTS_TYPED)


def incidents_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store incidents that have a description, with a rule-based category and four fields."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history.store_enriched(warehouse, data.typed())
    return flatten_extracted_fields(warehouse.table(tables.INCIDENTS_ENRICHED))


def incidents_enriched_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fallback enriched table: every typed row with a keyword-based category."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history.store_enriched(warehouse, data.typed(), fallback=True)
    return warehouse.table(tables.INCIDENTS_ENRICHED)


def hosted_model_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and store incidents using the hosted model configured in the session.

    ``enriched_by`` is 'rules' for rows with no model response, or all rows if no model is set.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    enricher = make_caching_model_enricher(warehouse, HostedModel.from_session(spark))
    history.store_enriched(warehouse, data.typed(), enricher)
    return flatten_extracted_fields(warehouse.table(tables.INCIDENTS_ENRICHED))


def road_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-road incident statistics used for risk scoring."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history.store_priors(warehouse, data.enriched())
    return warehouse.table(tables.ROAD_PRIORS)


def road_priors_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute priors by normalized road name, so punctuation doesn't split a road's history."""
    return pooled_priors(Dataset(spark, data_dir).enriched())


def road_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group road aliases as connected components of linked entered and mapped names."""
    return alias_groups(Dataset(spark, data_dir).read("incidents"))


def history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all history tables from the archived CSV exports, and return the priors."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history.refresh_history(warehouse, data.restored("incident_files"))
    return warehouse.table(tables.ROAD_PRIORS)


def keyword_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct description with its row count and keyword-based category."""
    return classify_by_keywords(
        count_descriptions(Dataset(spark, data_dir).read("incidents"))
    )


def keyword_category_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify descriptions by whole-word matching and flag differences from substring matching."""
    return classify_by_whole_words(
        count_descriptions(Dataset(spark, data_dir).read("incidents"))
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract road, direction, severity and emergency involvement per distinct description."""
    descriptions = Dataset(spark, data_dir).descriptions()
    fields = extracted_fields("description").alias("extracted_fields")
    return flatten_extracted_fields(descriptions.select("description", fields))


def sql_text_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by category and extracted fields using the registered SQL functions."""
    register_functions(spark)
    return spark.sql(
        _DESCRIPTION_PROFILE, incidents=Dataset(spark, data_dir).read("incidents")
    )


def custom_text_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify descriptions by lane status and weather notes by type using the literal model."""
    incidents = Dataset(spark, data_dir).read("incidents")
    warehouse = Warehouse.temporary(spark)

    def enrich_and_count(column: str) -> DataFrame:
        task = _CUSTOM_TASKS[column]
        table = f"incidents_by_{column}"
        enriched = store_text_enrichment(
            warehouse, table, incidents, column, task, literal_model
        )
        added_columns = [
            name for name in enriched.columns if name not in incidents.columns
        ]
        counts = enriched.dropna(subset=column).groupBy(column, *added_columns).count()
        return counts.select(
            F.lit(column).alias("source_column"),
            F.col(column).alias("source_text"),
            F.col("count").alias("n"),
            "label",
            *(
                F.col("extracted_fields")[name].alias(f"extracted_{name}")
                for name in task.fields
            ),
        )

    lane_counts, weather_counts = map(enrich_and_count, _CUSTOM_TASKS)
    return lane_counts.unionByName(weather_counts, allowMissingColumns=True)


def road_priors_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build priors from the history, then merge in the CSV exports without rescanning it."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    merges.seed_priors(warehouse, data.read("incidents"))
    return merges.ingest_new_exports(warehouse, data.restored("incident_files"))


def incident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV exports into the history and return the current row for each incident."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    merges.upsert_incidents(warehouse, data.read("incidents"))
    return merges.upsert_incidents(warehouse, materialize(data.exports()))


def enrichment_cache_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the CSV exports and return each description cache entry with its export row count."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    merges.extend_cache(warehouse, data.read("incidents"), load="history")
    enricher = merges.caching_enricher(warehouse, load="exports")
    counts = count_descriptions(
        enrich_incidents(parse_incident_times(data.exports()), enricher)
    )
    cache = warehouse.table(tables.DESCRIPTION_CACHE)
    return cache.join(counts, "description", "left").select(
        "description",
        "incident_category",
        (F.col("load") == "exports").alias("is_new"),
        F.zeroifnull("n").alias("file_records"),
    )

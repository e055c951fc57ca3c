"""Enrichers that improve on the offline rules using a language model or manual labels."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast import rules
from lanecast.functions.text import extracted_fields, keyword_category
from lanecast.operators.incidents import Enricher, enrich_by_rules
from lanecast.operators.inference import InferenceRunner, TextModel, ask_model
from lanecast.operators.skew import lookup
from lanecast.operators.text_tasks import TextTask, enrich_text

log = logging.getLogger(__name__)

INCIDENT_TASK = TextTask(
    rules.CATEGORIES,
    rules.EXTRACTED_FIELDS,
    {
        "direction": rules.DIRECTIONS,
        "severity": rules.SEVERITIES,
        "involves_emergency_vehicles": ("true", "false"),
    },
)


def make_model_enricher(
    model: TextModel | None, runner: InferenceRunner = ask_model
) -> Enricher:
    """Create an enricher that runs inference once per distinct description.

    Falls back to the offline rules if no model is given, or for rows where it fails or returns no
    valid category. ``enriched_by`` records the source and ``model_error`` the failure reason. The
    enricher raises if the model fails on every input.
    """

    def enrich(df: DataFrame) -> DataFrame:
        if model is None:
            log.info(
                "No model is configured, so the offline rules enrich all incidents"
            )
            provenance = {
                "enriched_by": F.lit("rules"),
                "model_error": F.lit(None).cast("string"),
            }
            return enrich_by_rules(df).withColumns(provenance)
        normalized_road = F.nullif(F.upper(F.trim("extracted_fields.road")), F.lit(""))
        model_fields = F.col("extracted_fields").withField("road", normalized_road)
        return enrich_text(df, "description", INCIDENT_TASK, model, runner).select(
            *df.columns,
            F.coalesce("label", keyword_category("description")).alias(
                "incident_category"
            ),
            F.coalesce(model_fields, extracted_fields("description")).alias(
                "extracted_fields"
            ),
            F.when(F.isnull("label"), "rules").otherwise("model").alias("enriched_by"),
            "model_error",
        )

    return enrich


def make_manual_label_enricher(
    labels: DataFrame, base_enricher: Enricher = enrich_by_rules
) -> Enricher:
    """Wrap an enricher to override its category with the latest manual label per description."""

    def enrich(df: DataFrame) -> DataFrame:
        latest = labels.groupBy("description").agg(
            F.max_by("category", "label_id").alias("_label")
        )
        enriched = base_enricher(df)
        joined = lookup(enriched, latest, ["description"], "left", key_source=df)
        category = F.coalesce("_label", "incident_category")
        return joined.withColumn("incident_category", category).select(enriched.columns)

    return enrich

"""Transformations that depend only on the description, computed once per distinct text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.text import keyword_category
from lanecast.operators.inference import DEFAULT_BATCH_SIZE, TextModel, ask_model
from lanecast.operators.rows import aggregate_with_total
from lanecast.rules import CATEGORIES

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def count_descriptions(incidents: DataFrame) -> DataFrame:
    """Return each distinct ``description`` with its row count ``n``."""
    return incidents.groupBy("description").agg(F.count("*").alias("n"))


def classify_by_whole_words(df: DataFrame) -> DataFrame:
    """Add the whole-word ``incident_category``, flagged ``changed`` if substring matching differs."""
    labelled = df.withColumn(
        "incident_category", keyword_category("description", whole_words=True)
    )
    is_changed = F.col("incident_category") != keyword_category("description")
    return labelled.withColumn("changed", is_changed)


def classify_by_model(
    descriptions: DataFrame,
    model: TextModel,
    labels: Sequence[str] = CATEGORIES,
    batch_size: int = DEFAULT_BATCH_SIZE,
    num_tasks: int | None = None,
) -> DataFrame:
    """Classify each description with a model, adding ``incident_category`` and ``error``.

    Intended for a classifier with a fixed label set that takes raw text as input. To prompt a
    language model with task instructions, use :func:`lanecast.operators.text_tasks.enrich_text`.

    The error is 'failed' if the model fails on that text alone, and 'invalid_label' if its
    response is not in ``labels``. A failure on one text never affects another.
    """
    is_valid_label = F.col("answer").isin(list(labels))
    error = (
        F.when(F.col("failure").isNotNull(), "failed")
        .when(is_valid_label, F.lit(None))
        .otherwise("invalid_label")
    )
    responses = ask_model(
        descriptions, "description", model, batch_size, num_tasks, must_answer=False
    )
    return responses.select(
        *descriptions.columns,
        F.when(is_valid_label, F.col("answer")).alias("incident_category"),
        error.alias("error"),
    )


def estimate_distinct_descriptions(enriched: DataFrame) -> DataFrame:
    """Count rows and estimate distinct descriptions per month, with a total row labelled 'all'.

    Only fixed-size HyperLogLog sketches are shuffled, never the texts.
    """
    hashed = enriched.select(
        F.coalesce(F.date_format("start_time", "yyyy-MM"), F.lit("unknown")).alias(
            "period"
        ),
        # Hash first, because the sketch would otherwise ignore empty strings.
        F.xxhash64("description").alias("text_hash"),
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("text_hash", _SKETCH_BITS))
    return aggregate_with_total(
        hashed,
        "period",
        "all",
        F.count("text_hash").alias("n"),
        estimate.alias("distinct_descriptions"),
    )

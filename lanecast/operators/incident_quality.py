"""Data quality checks for the incident history and its rule-based enrichment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions.names import name_key
from lanecast.functions.times import parse_incident_time
from lanecast.operators.incidents import classify_by_keywords
from lanecast.operators.rows import filter_no_pushdown
from lanecast.operators.skew import lookup

# Maps each check name to a SQL predicate that is true for failing rows.
_CHECKS = {
    "missing_id": "incident_id IS NULL",
    "missing_road": "road_inc IS NULL",
    "missing_description": "description IS NULL",
    "missing_start": "start_time IS NULL",
    "missing_end": "end_time IS NULL",
    "bad_start": "start_time IS NOT NULL AND _start IS NULL",
    "bad_end": "end_time IS NOT NULL AND _end IS NULL",
    "negative_duration": "_end < _start",
    "repeated_id": "_copies > 1",
}


def find_invalid_incidents(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with their ``failed_checks``.

    Downstream, these rows would produce nulls, be dropped or be double-counted.
    """
    duplicate_ids = (
        raw.filter(F.col("incident_id").isNotNull())
        .groupBy("incident_id")
        .agg(F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    parsed = lookup(raw, duplicate_ids, ["incident_id"], "left").withColumns(
        {
            "_start": parse_incident_time("start_time"),
            "_end": parse_incident_time("end_time"),
        }
    )
    failure_predicate = " OR ".join(f"({condition})" for condition in _CHECKS.values())
    failures = F.array(
        *(F.when(F.expr(condition), name) for name, condition in _CHECKS.items())
    )
    return filter_no_pushdown(parsed, F.expr(failure_predicate)).select(
        *raw.columns, F.array_compact(failures).alias("failed_checks")
    )


def summarize_checks(invalid_incidents: DataFrame, raw: DataFrame) -> DataFrame:
    """Return ``failed_rows`` and ``total_rows`` per check, including checks with no failures."""
    counts = invalid_incidents.agg(
        *(
            F.count_if(F.array_contains("failed_checks", name)).alias(name)
            for name in _CHECKS
        )
    )
    summary = counts.unpivot([], list(_CHECKS), "check_name", "failed_rows")
    return summary.withColumn("total_rows", raw.agg(F.count("*")).scalar())


def category_confusion(labels: DataFrame) -> DataFrame:
    """Compute the confusion matrix of manual ``category`` labels against keyword categories."""
    counts = (
        classify_by_keywords(labels)
        .groupBy("category", "incident_category")
        .agg(F.count("*").alias("n"))
    )
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("category"))
    )


def _compare_extracted_field(field: str, recorded_col: str) -> Column:
    extracted_col = f"extracted_fields.{field}"
    outcome = (
        F.when(F.isnull(recorded_col) & F.isnull(extracted_col), "neither")
        .when(F.isnull(extracted_col), "only_recorded")
        .when(F.isnull(recorded_col), "only_extracted")
        .when(F.col(recorded_col) == F.col(extracted_col), "same")
        .when(name_key(recorded_col) == name_key(extracted_col), "same")
        .otherwise("different")
    )
    return F.struct(F.lit(field).alias("field"), outcome.alias("outcome"))


def extraction_agreement(enriched: DataFrame) -> DataFrame:
    """Count how often the extracted road and direction agree with the recorded values."""
    comparisons = F.array(
        _compare_extracted_field("road", "road_inc"),
        _compare_extracted_field("direction", "direction"),
    )
    outcomes = enriched.select(F.inline(comparisons))
    return outcomes.groupBy("field", "outcome").agg(F.count("*").alias("n"))

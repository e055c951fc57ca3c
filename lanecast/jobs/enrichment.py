"""Persistence of language model output: enriched tables and a response cache."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast import tables
from lanecast.models.hosted import HostedModel
from lanecast.operators.incidents import Enricher
from lanecast.operators.inference import (
    InferenceRunner,
    TextModel,
    ask_model,
    report_failures,
)
from lanecast.operators.model_enrichment import make_model_enricher
from lanecast.operators.text_tasks import TextTask, enrich_text
from lanecast.sources.storage import materialize
from lanecast.sources.warehouse import Warehouse


def make_caching_asker(
    warehouse: Warehouse, model_name: str, num_tasks: int | None = None
) -> InferenceRunner:
    """Wrap :func:`ask_model` with a cache that skips prompts this model has already answered.

    Full responses are keyed by a hash of the model name and the prompt, so entries are never shared
    across models or tasks. Failures are not cached and are retried on the next run; they raise an
    error only if no prompt has a response.
    """

    def run_cached_inference(
        df: DataFrame, prompt_col: str, model: TextModel
    ) -> DataFrame:
        cache_key = F.sha2(F.concat(F.lit(f"{model_name}\n"), prompt_col), 256)
        keyed_df = materialize(df.withColumn("digest", cache_key))
        hits_df = keyed_df.select(
            "digest", F.lit(None).cast("string").alias("answer")
        ).limit(0)
        if (
            cache_df := warehouse.stored_so_far(tables.MODEL_ANSWERS, hits_df.schema)
        ) is not None:
            hits_df = cache_df.join(keyed_df.select("digest"), "digest", "left_semi")
        joined_df = materialize(keyed_df.join(hits_df, "digest", "left"))
        misses_df = joined_df.filter("answer IS NULL").drop("answer")
        new_responses_df = ask_model(
            misses_df, prompt_col, model, tasks=num_tasks, must_answer=False
        )
        warehouse.append(
            tables.MODEL_ANSWERS, new_responses_df.select("digest", "answer").dropna()
        )
        result_df = new_responses_df.unionByName(
            joined_df.filter("answer IS NOT NULL"), allowMissingColumns=True
        )
        report_failures(result_df, prompt_col)
        return result_df.drop("digest")

    return run_cached_inference


def make_caching_model_enricher(
    warehouse: Warehouse, model: TextModel | None
) -> Enricher:
    """Like :func:`make_model_enricher`, but cache a hosted model's responses under its name."""
    runner = (
        make_caching_asker(warehouse, model.name)
        if isinstance(model, HostedModel)
        else ask_model
    )
    return make_model_enricher(model, runner)


def store_text_enrichment(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    text_col: str,
    task: TextTask,
    model: TextModel,
    runner: InferenceRunner = ask_model,
) -> DataFrame:
    """Overwrite a table with ``df`` plus the label, extracted fields and error for ``text_col``."""
    return warehouse.replace(table, enrich_text(df, text_col, task, model, runner))

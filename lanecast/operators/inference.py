"""Distributed batch inference with a user-supplied text model."""

import logging
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.sources.storage import materialize

log = logging.getLogger(__name__)

# Takes a batch of texts and returns one prediction per text. It may raise to fail the whole
# batch, or return an exception in place of an individual prediction.
TextModel = Callable[[list[str]], Sequence[str | Exception | None]]

# Adds `answer` and `failure` for a named column of distinct texts, as :func:`ask_model` does.
InferenceRunner = Callable[[DataFrame, str, TextModel], DataFrame]

DEFAULT_BATCH_SIZE = 64
TASKS_SETTING = "spark.lanecast.model.tasks"


class ModelUnavailable(RuntimeError):
    """Raised when inference fails for every input text."""


def _predict_batch(model: TextModel, texts: list[str]) -> list[str | Exception | None]:
    """Run the model on a batch, recursively bisecting on error to isolate the failing inputs."""
    try:
        predictions = list(model(texts))
        if len(predictions) != len(texts):
            raise ValueError(f"{len(predictions)} answers for {len(texts)} texts")
        return predictions
    except Exception as exc:
        if len(texts) == 1:
            return [exc]
    midpoint = len(texts) // 2
    return _predict_batch(model, texts[:midpoint]) + _predict_batch(
        model, texts[midpoint:]
    )


def _to_result_and_error(
    prediction: str | Exception | None,
) -> tuple[str | None, str | None]:
    if isinstance(prediction, Exception):
        return None, f"{type(prediction).__name__}: {prediction}"
    return None if prediction is None else str(prediction), None


def report_failures(results: DataFrame, text: str, must_answer: bool = True) -> None:
    """Log the inference failure count, or raise if all inputs failed and ``must_answer`` is set."""
    total, failed, error = results.agg(
        F.count(text), F.count("failure"), F.min("failure")
    ).first()
    if failed and failed == total and must_answer:
        raise ModelUnavailable(
            f"The model failed on all {total} texts, for example with {error}"
        )
    if failed:
        log.warning(
            "The model failed on %d of %d texts, for example with %s",
            failed,
            total,
            error,
        )
    else:
        log.info("The model answered all %d texts", total)


def ask_model(
    rows: DataFrame,
    text: str,
    model: TextModel,
    batch_size: int = DEFAULT_BATCH_SIZE,
    tasks: int | None = None,
    must_answer: bool = True,
) -> DataFrame:
    """Run inference on the column named by ``text``, adding ``answer`` and ``failure`` columns.

    Null texts are not sent to the model. The input is repartitioned into exactly ``tasks``
    partitions regardless of its size, which also caps concurrent requests. ``tasks`` defaults to
    the session's ``spark.lanecast.model.tasks``, falling back to its default parallelism.

    The result is materialized so that the inference cost is incurred only once and downstream
    stage retries see the same predictions. For ``must_answer``, see :func:`report_failures`.
    """

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            non_null_texts = batch[text].drop_null().to_pylist()
            predictions = (
                prediction
                for start in range(0, len(non_null_texts), batch_size)
                for prediction in _predict_batch(
                    model, non_null_texts[start : start + batch_size]
                )
            )
            valid_mask = batch[text].is_valid().to_pylist()
            outputs = [
                _to_result_and_error(next(predictions) if is_valid else None)
                for is_valid in valid_mask
            ]
            for index, name in enumerate(("answer", "failure")):
                values = pa.array([output[index] for output in outputs], pa.string())
                batch = batch.append_column(name, values)
            yield batch

    spark = rows.sparkSession
    tasks = tasks or int(
        spark.conf.get(TASKS_SETTING, str(spark.sparkContext.defaultParallelism))
    )
    schema = f"{rows.schema.toDDL()}, answer string, failure string"
    results = materialize(
        rows.repartition(tasks, F.xxhash64(text)).mapInArrow(predict_partition, schema)
    )
    report_failures(results, text, must_answer)
    return results

"""Helpers for running NumPy code on bounded row chunks and materializing intermediate results."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanecast.session import configure
from lanecast.sources.storage import materialize

Columns = Mapping[str, object]

MEGABYTE = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure the session, capping the Arrow batch size for long texts unless already set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(8 * MEGABYTE))
    return configure(spark)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files."""
    conf = configure_session(df.sparkSession).conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary")


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    return pa.RecordBatch.from_pydict(dict(columns), schema=schema)


def as_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from the same inputs as :func:`as_batch`."""
    return pa.Table.from_batches([as_batch(columns, schema)])


def save_records(
    spark: SparkSession, records: Sequence[tuple], ddl: str, folder: str
) -> None:
    """Write a small list of model records to a new folder, preserving their order."""
    table = as_table(
        {"records": [records]}, arrow_schema(f"records array<struct<{ddl}>>")
    )
    spark.createDataFrame(table).write.parquet(folder)


def load_records(spark: SparkSession, folder: str) -> list[Row]:
    """Load records written by :func:`save_records`."""
    return spark.read.parquet(folder).first().records


def _iter_chunks(
    arrays: Sequence[pa.Array], chunk_bytes: int
) -> Iterator[list[pa.Array]]:
    """Yield even, row-aligned chunks of about ``chunk_bytes``, measured on the first array."""
    row_bytes = pc.binary_length(arrays[0]).fill_null(0).to_numpy().astype(np.int64) + 1
    total = max(1, int(row_bytes.sum()))
    chunk_ids = (
        (np.cumsum(row_bytes) - row_bytes) * max(1, round(total / chunk_bytes)) // total
    )
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, stop in pairwise([*chunk_starts, len(row_bytes)]):
        yield [array[start:stop] for array in arrays]


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Columns],
    ddl: str,
    chunk_bytes: int = MEGABYTE,
) -> DataFrame:
    """Add columns by applying ``compute`` to ``inputs`` as a scalar Arrow UDF.

    Chunks are sized by the first input, which must be a string or binary column. Columns not in
    ``inputs`` stay in the JVM.
    """
    configure_session(df.sparkSession)
    schema = arrow_schema(ddl)
    result_col = temp_column_name()

    def compute_in_chunks(*arrays: pa.Array) -> pa.Array:
        batches = (
            as_batch(compute(*chunk), schema)
            for chunk in _iter_chunks(arrays, chunk_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    compute_udf = F.arrow_udf(compute_in_chunks, ddl).asNondeterministic()
    fields = {name: F.col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, compute_udf(*inputs))
        .withColumns(fields)
        .drop(result_col)
    )


def map_chunks(
    df: DataFrame,
    inputs: Sequence[Column | str],
    compute: Callable[..., Columns],
    ddl: str,
    chunk_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``compute`` to each chunk of ``inputs``. Each call may return any number of rows."""
    configure_session(df.sparkSession)
    schema = arrow_schema(ddl)

    def compute_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch.columns, chunk_bytes):
                yield as_batch(compute(*chunk), schema)

    inputs_df = df.select(*inputs).toDF(*(f"input_{i}" for i in range(len(inputs))))
    return inputs_df.mapInArrow(compute_in_chunks, ddl)


def apply_text_step(
    documents: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a step that filters rows or rewrites ``text``, preserving all other columns."""
    struct_col = temp_column_name()
    result = step(documents.select("doc_id", "text", F.struct("*").alias(struct_col)))
    columns = {name: F.col(struct_col)[name] for name in documents.columns} | {
        "text": F.col("text")
    }
    return result.select(*(column.alias(name) for name, column in columns.items()))

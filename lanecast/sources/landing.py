"""I/O for the landing folder, where pollers write weather readings as JSON Lines."""

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.strict_json import parse_object
from lanecast.schemas import READING_COLUMNS, READINGS
from lanecast.sources import storage
from lanecast.sources.folders import (
    NO_AGE_LIMIT_OPTIONS,
    SHARDS,
    RECURSIVE_LOOKUP_OPTIONS,
)


def _fingerprint(readings: DataFrame) -> str:
    """Compute a deterministic content fingerprint that is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")
    row_count, hash_sum = readings.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:x}"


def land_readings(readings: DataFrame, folder: str, batch: str | None = None) -> None:
    """Atomically write a batch of readings to the landing folder, unless it already exists.

    The batch is identified by ``batch``, which defaults to a fingerprint of its content.
    """
    spark = readings.sparkSession
    readings = readings.select(*READING_COLUMNS)
    batch = batch or _fingerprint(readings)
    shard_path = f"{folder}/shard={zlib.crc32(batch.encode()) % SHARDS}"
    if not storage.exists(spark, f"{shard_path}/batch={batch}"):
        with storage.scratch_scope(spark):
            staging_folder = storage.create_scratch_folder(spark, hidden_in=shard_path)
            readings.write.json(staging_folder, mode="append", ignoreNullFields=False)
            storage.rename(spark, staging_folder, f"{shard_path}/batch={batch}")


def is_not_blank(line_col: str) -> Column:
    """Check whether a line contains any non-whitespace character."""
    return F.col(line_col).rlike(r"\S")


def parse_reading(line_col: str) -> Column:
    """Parse a line into a reading struct, or null if it is not a valid JSON object."""
    return parse_object(line_col, READINGS)


def stream_landed_readings(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the landing folder with the fixed readings schema, one row per non-blank line.

    Malformed lines produce all-null rows, and fields of the wrong type become null.
    """
    rate_limit_options = (
        {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    )
    lines = spark.readStream.options(
        **RECURSIVE_LOOKUP_OPTIONS, **NO_AGE_LIMIT_OPTIONS, **rate_limit_options
    ).text(folder)
    # Use a generator to parse each line once. With a projection, predicate pushdown would copy
    # the parse expression into every downstream filter.
    fields = F.inline(F.array(parse_reading("value")))
    return lines.filter(is_not_blank("value")).select(fields).select(*READING_COLUMNS)

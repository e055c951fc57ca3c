"""Readers for CSV exports from the incident reporting system."""

import csv
import math
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lanecast.schemas import INCIDENT_COLUMNS
from lanecast.sources.folders import (
    NO_AGE_LIMIT_OPTIONS,
    RECURSIVE_LOOKUP_OPTIONS,
    file_name_from_path,
    source_file_name,
)
from lanecast.sources.storage import materialize, create_scratch_folder

# Maximum number of files per read when processing a backlog.
FILES_PER_READ = 10_000


def _read_header(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Return the header of an arbitrary input file, or the required columns if none is found."""
    at_file_start = F.col("_metadata.file_block_start") == 0
    lines = spark.read.options(**RECURSIVE_LOOKUP_OPTIONS).text(path)
    header_row = lines.filter(at_file_start & F.col("value").rlike(r"\S")).first()
    if header_row is None:
        return list(INCIDENT_COLUMNS)
    return next(csv.reader([header_row.value], escapechar="\\"))


def read_incident_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV files with headers, or a folder of them, with all columns as strings.

    Empty fields become null, short records are padded and extra fields are dropped. Raises
    ValueError if a required column is missing. A header mismatch between files fails the read
    instead of loading values into the wrong columns.
    """
    header = _read_header(spark, path)
    missing = [name for name in INCIDENT_COLUMNS if name not in header]
    if missing:
        raise ValueError(
            f"The incident files in {path} lack the columns {', '.join(missing)}."
        )
    lowercase_header = [name.lower() for name in header]
    column_names = [
        name if name and lowercase_header.index(name.lower()) == index else f"_c{index}"
        for index, name in enumerate(header)
    ]
    schema = StructType([StructField(name, StringType()) for name in column_names])
    # Spark can validate headers only if no blank or duplicate column name had to be replaced.
    reader = spark.read.options(**RECURSIVE_LOOKUP_OPTIONS)
    return reader.csv(
        path, schema, header=True, escape="\\", enforceSchema=column_names != header
    )


def read_incident_exports(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the nine incident columns and add each record's ``source_file``."""
    records = read_incident_csv(spark, path)
    return records.select(*INCIDENT_COLUMNS, source_file_name().alias("source_file"))


def _glob_escaped_path() -> Column:
    """Escape the ``path`` column so readers do not interpret it as a glob pattern."""
    return F.regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0").alias("path")


def stream_export_paths(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each non-empty file that lands in a folder, without opening it."""
    rate_limit_options = (
        {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    )
    options = {**RECURSIVE_LOOKUP_OPTIONS, **NO_AGE_LIMIT_OPTIONS, **rate_limit_options}
    schema = "path string, modificationTime timestamp, length long, content binary"
    return spark.readStream.load(folder, "binaryFile", schema, **options).select(
        _glob_escaped_path()
    )


def materialize_listing(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Materialize a file listing in scratch storage.

    The listing is coalesced because file names need far fewer tasks than file contents would.
    """
    return materialize(
        files.coalesce(spark.sparkContext.defaultParallelism), session=spark
    )


def list_new_exports(folder: str, processed_files: DataFrame) -> DataFrame:
    """List the ``path`` and ``source_file`` of the folder's files not in ``processed_files``.

    File contents are not read.
    """
    spark = processed_files.sparkSession
    files = spark.read.options(**RECURSIVE_LOOKUP_OPTIONS).load(folder, "binaryFile")
    listing = files.select(
        _glob_escaped_path(), file_name_from_path(F.col("path")).alias("source_file")
    )
    return materialize(
        materialize_listing(spark, listing).join(
            processed_files, "source_file", "left_anti"
        )
    )


def stage_exports(
    files: DataFrame, files_per_read: int = FILES_PER_READ
) -> DataFrame | None:
    """Stage and return the records for a materialized file listing, or None if it is empty.

    Each ``path`` is read with :func:`read_incident_exports`, at most ``files_per_read`` at a time.
    The records are staged in a scratch folder so that a backlog of any size needs only one merge.
    """
    spark = files.sparkSession
    num_batches = math.ceil(files.count() / files_per_read)
    if not num_batches:
        return None
    staging_folder = create_scratch_folder(spark)
    paths = (
        row.path
        for row in files.select("path").repartition(num_batches).toLocalIterator()
    )
    while path_batch := list(islice(paths, files_per_read)):
        records = read_incident_exports(spark, path_batch)
        records.write.parquet(staging_folder, "append")
    return spark.read.schema(records.schema).parquet(staging_folder)

"""Utilities for restoring files from an archive table and listing folders.

Files written by this library are hash-sharded into subfolders, which Spark tasks write and list.
File names are escaped because Spark ignores or fails on many ordinary names, such as ``_a.csv``
and ``10:00.csv``. Tasks access mounted folders directly. Other file systems are accessed through
Spark's own writer and readers, with the same file names and content.
"""

import os
import uuid
from collections.abc import Container, Iterator
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.sources import storage

SHARDS = 16
# Reader option needed to discover files in the shard subfolders.
RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}
# By default a file stream skips files that are over a week older than the newest one it has seen.
NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_LOCAL_SCHEME = "file:"
# Spark treats files with these prefixes as metadata and skips them.
_HIDDEN_PREFIXES = ("_", ".")
_NAMES_PER_BATCH = 10_000


def _encode_file_name(name: Column) -> Column:
    """URL-encode a file name, using ``~`` instead of ``%``.

    Also escapes characters that would make Spark hide, glob-expand or decompress the file.
    """
    encoded = F.translate(F.url_encode(name), "%", "~")
    for pattern, escape in (
        (r"\*", "~2A"),
        ("^_", "~5F"),
        (r"^\.|\.(?!(csv|json)$)", "~2E"),
    ):
        encoded = F.regexp_replace(encoded, pattern, escape)
    invalid_name_error = F.raise_error(
        F.concat(F.lit("Not the name of a data file: "), name)
    )
    return F.when(name.contains("/") | (name == ""), invalid_name_error).otherwise(
        encoded
    )


def file_name_from_path(path: Column) -> Column:
    """Extract the original file name from a path, decoding it if the file was restored."""
    encoded = F.regexp_extract(
        path, r"/shard=\d+/(?:file_name=)?([\w.+~-]+)(?:/part-[^/]*)?$", 1
    )
    decoded = F.try_url_decode(F.translate(F.nullif(encoded, F.lit("")), "~", "%"))
    return F.coalesce(decoded, F.substring_index(path, "/", -1))


def source_file_name() -> Column:
    """Return the name of each row's source file."""
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return file_name_from_path(path)


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty file as an archive row: ``file_name``, ``landed_at`` and ``content``."""
    return (
        spark.read.options(**RECURSIVE_LOOKUP_OPTIONS)
        .text(folder, wholetext=True)
        .select(
            source_file_name().alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("content"),
        )
    )


def _filter_new_files(folder: str, files: DataFrame) -> DataFrame:
    existing_files = read_whole_files(files.sparkSession, folder).select(
        "file_name", F.sha2("content", 256).alias("digest")
    )
    conflict_error = F.raise_error(
        F.concat("file_name", F.lit(" exists with other content"))
    )
    content_differs = F.col("digest") != F.sha2("content", 256)
    is_new = F.when(content_differs, conflict_error).otherwise(F.isnull("digest"))
    return files.join(existing_files, "file_name", "left").filter(is_new).drop("digest")


def _write_on_executors(files: DataFrame, folder: str) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, name, content in zip(*batch.columns, strict=True):
                temp_path = Path(folder, f"shard={shard}", f".{uuid.uuid4().hex}")
                temp_path.parent.mkdir(exist_ok=True)
                temp_path.write_bytes(content.as_buffer().to_pybytes() + b"\n")
                temp_path.rename(temp_path.with_name(name.as_py()))
            yield batch.select(["file_name"])

    files.mapInArrow(write_partition, "file_name string").write.save(
        format="noop", mode="append"
    )


def restore_files(archive: DataFrame, folder: str) -> None:
    """Write each archive row's ``content`` to ``folder`` under its ``file_name``.

    Every restored file ends with a newline. Files are renamed into place once fully written, so
    streams never read partial files. Restoring is idempotent, but fails if a file with the same
    name already exists with different content.
    """
    spark = archive.sparkSession
    name = F.col("file_name")
    target = storage.qualify_path(spark, folder)
    newline_suffix = F.when(F.col("content").endswith("\n"), "").otherwise("\n")
    files = archive.select(name, F.concat("content", newline_suffix).alias("content"))
    if storage.has_content(spark, target):
        files = _filter_new_files(target, files)
    storage.make_folder(spark, target)
    sharded_files = files.select(
        F.pmod(F.hash(name), F.lit(SHARDS)).alias("shard"),
        _encode_file_name(name).alias("file_name"),
        F.left("content", F.length("content") - 1),
    )
    if target.startswith(_LOCAL_SCHEME):
        _write_on_executors(sharded_files, target.removeprefix(_LOCAL_SCHEME))
    else:
        sharded_files.write.save(
            target,
            "text",
            "append",
            ["shard", "file_name"],
            **storage.isolated_staging_options(),
        )


def restore_to_scratch(archive: DataFrame) -> str:
    """Restore an archive into a new scratch folder and return that folder."""
    folder = storage.create_scratch_folder(archive.sparkSession)
    restore_files(archive, folder)
    return folder


def _walk(folder: str, excluded_paths: Container[str] = ()) -> Iterator[str]:
    with os.scandir(folder) as entries:
        for entry in entries:
            if (
                not entry.name.startswith(_HIDDEN_PREFIXES)
                and entry.path not in excluded_paths
            ):
                yield from _walk(entry.path) if entry.is_dir() else [entry.path]


def _list_on_executors(spark: SparkSession, folder: str) -> DataFrame:
    """List files using up to one task per shard, plus one for external files outside the shards."""
    roots = [folder, *(f"{folder}/shard={shard}" for shard in range(SHARDS))]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigned_roots = (
            roots[index] for batch in batches for index in batch["id"].to_pylist()
        )
        paths = (
            path
            for root in assigned_roots
            if os.path.isdir(root)
            for path in _walk(root, roots)
        )
        while path_batch := list(islice(paths, _NAMES_PER_BATCH)):
            yield pa.record_batch({"path": path_batch})

    num_tasks = min(len(roots), spark.sparkContext.defaultParallelism)
    return spark.range(len(roots), numPartitions=num_tasks).mapInArrow(
        scan_partition, "path string"
    )


def _list_with_spark_reader(spark: SparkSession, folder: str) -> DataFrame:
    """List files with ``WholeTextFileInputFormat``, the only Spark reader that reports empty files."""
    text_class = "org.apache.hadoop.io.Text"
    conf_prefix = "mapreduce.input.fileinputformat"
    hadoop_conf = {
        f"{conf_prefix}.input.dir.recursive": "true",
        f"{conf_prefix}.split.maxsize": str(2**27),
    }
    files = spark.sparkContext.newAPIHadoopFile(
        folder,
        "org.apache.spark.input.WholeTextFileInputFormat",
        text_class,
        text_class,
        conf=hadoop_conf,
    )
    return spark.createDataFrame(files.keys(), "string").toDF("path")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``file_name`` of every data file in a folder, including empty files."""
    target = storage.qualify_path(spark, folder)
    if target.startswith(_LOCAL_SCHEME):
        paths = _list_on_executors(spark, target.removeprefix(_LOCAL_SCHEME))
    else:
        paths = _list_with_spark_reader(spark, target)
    return paths.select(file_name_from_path(F.col("path")).alias("file_name"))

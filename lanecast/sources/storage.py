"""Path, marker file and scratch folder utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch folders created by this process, tracked per materialized DataFrame and per scope.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "folders_in_scope", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including the file system scheme Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_content(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder exists and is not empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if the path is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return None if status.isDirectory() else status.getLen()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in a folder that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within the same file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def has_partitions(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains Hive-style partitions, such as ``day=2024-03-07``."""
    return bool(find(spark, folder, "*=*"))


def write_marker(
    spark: SparkSession, folder: str, label: str, number: int, line: str
) -> str:
    """Write ``line`` to a numbered marker file that Spark readers ignore, and return its name.

    The marker becomes visible only once fully written, and never overwrites an existing one.
    """
    name = f"_{label}-{number}"
    temp_path = f"{folder}/_draft{uuid.uuid4().hex}"
    if exists(spark, f"{folder}/{name}"):
        raise FileExistsError(f"Another job has written {folder}/{name}")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(line.encode("ascii"))
    rename(spark, temp_path, f"{folder}/{name}")
    return name


def read_marker(spark: SparkSession, folder: str, label: str) -> str | None:
    """Read the highest-numbered file from :func:`write_marker`, or return None if none exists."""
    numbers = [
        int(path.rpartition("-")[2]) for path in find(spark, folder, f"_{label}-*")
    ]
    if not numbers:
        return None
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/_{label}-{max(numbers)}")
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode("ascii")


def isolated_staging_options() -> dict[str, str]:
    """Return write options that give an append its own staging folder.

    By default all jobs share a staging folder, so the next job to commit would also commit any
    files left behind by a crashed job.
    """
    return {"mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31)}


@cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lanecast-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, used for data that must survive executor loss.

    If none is configured, local mode falls back to a temporary folder. On a cluster this raises
    instead, because a temporary folder would not be shared between executors.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return _create_local_temp_dir().name
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
    )


def create_scratch_folder(spark: SparkSession, hidden_in: str | None = None) -> str:
    """Create a scratch folder that is deleted on application exit, and return its path.

    It is created in the shared folder, or in ``hidden_in`` with a name that Spark readers ignore.
    """
    name = f"lanecast-{uuid.uuid4().hex}"
    path = f"{hidden_in}/_{name}" if hidden_in else f"{shared_folder(spark)}/{name}"
    folder = qualify_path(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (scoped_folders := _folders_in_scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for paths that the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch folders created inside the block on exit.

    Yields a function that excludes a :func:`materialize` result from this cleanup and returns it.
    """
    outer_folders = _folders_in_scope.get()
    folders = []

    def retain(df: DataFrame) -> DataFrame:
        folders.remove(_materialized_paths[df])
        if outer_folders is not None:
            outer_folders.append(_materialized_paths[df])
        return df

    token = _folders_in_scope.set(folders)
    try:
        yield retain
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            delete_owned_path(spark, folder)


def materialize(
    rows: DataFrame, compression: str | None = None, session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back, in ``session`` if given.

    This truncates the lineage, so later steps avoid recomputation and survive executor loss. Unlike
    a checkpoint, the files support column pruning and give the optimizer size statistics. They are
    kept until :func:`release`, the end of a :func:`scratch_scope` or application exit.
    """
    spark = session or rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").parquet(folder, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_paths[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_paths.pop(df, None):
            delete_owned_path(df.sparkSession, folder)

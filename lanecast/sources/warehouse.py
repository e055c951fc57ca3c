"""Table and view management for the catalog namespace used by the jobs."""

import atexit
import logging
import re
import threading
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanecast.functions.wording import sql_literal
from lanecast.session import configure
from lanecast.sources import storage, versions
from lanecast.sources.versions import Version

log = logging.getLogger(__name__)

BUCKET_COLUMN = "hash_bucket"
GRACE_SETTING = "spark.lanecast.tables.graceSeconds"
_DEFAULT_GRACE_SECONDS = "900"
# Number of parts in one size tier that are compacted into a single part of the next tier.
_FAN_IN = 8
_SOURCES_PREFIX = "Reads: "

# Prevents a streaming thread from reverting the catalog to a version another thread just replaced.
_catalog_lock = threading.RLock()


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(f"Not a plain SQL name: {name!r}")
    return name


def gather_buckets(rows: DataFrame) -> DataFrame:
    """Rebalance rows by bucket, splitting large buckets across multiple tasks."""
    return rows.hint("rebalance", BUCKET_COLUMN)


@dataclass(frozen=True)
class Warehouse:
    """A catalog namespace whose tables are stored under one root folder.

    A table is either append-only or versioned through :mod:`lanecast.sources.versions`. A
    superseded version stays readable for ``spark.lanecast.tables.graceSeconds`` (15 minutes by
    default).

    A table that exists in storage but not in the catalog is registered on first use, so jobs can
    resume across runs even with an in-memory catalog.
    """

    spark: SparkSession
    namespace: str
    location: str
    table_format: str = "parquet"
    _published: dict[str, Version] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        table_format: str = "parquet",
    ) -> "Warehouse":
        """Open ``namespace``, creating it at ``location`` if it does not exist."""
        configure(spark)
        location_clause = (
            f" LOCATION {sql_literal(storage.qualify_path(spark, location))}"
            if location
            else ""
        )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_validate_identifier(namespace)}{location_clause}"
        )
        folder = unquote(spark.catalog.getDatabase(namespace).locationUri).rstrip("/")
        return cls(spark, namespace, folder, _validate_identifier(table_format))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty namespace in a scratch folder. Both are removed on application exit."""
        namespace = f"lanecast_{uuid.uuid4().hex}"

        @atexit.register
        def drop_namespace() -> None:
            # Best effort: this fails if the caller has already stopped the session.
            with suppress(Exception):
                spark.sql(f"DROP NAMESPACE {namespace} CASCADE")

        return cls.open(spark, namespace, storage.create_scratch_folder(spark))

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified name of a table or view."""
        return f"{self.namespace}.{_validate_identifier(name)}"

    def folder(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.location}/{_validate_identifier(name)}"

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in storage, regardless of which session wrote it."""
        return storage.has_content(self.spark, self.folder(name))

    def in_catalog(self, name: str) -> bool:
        """Return whether a table or view is registered in the session's catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def version(self, name: str) -> Version | None:
        """Return the latest committed version of a table, or None if it has no versions."""
        return versions.current(self.spark, self.folder(name))

    def register(
        self, name: str, path: str | None = None, file_format: str | None = None
    ) -> None:
        """Register existing files as an external table, unless it is already in the catalog."""
        if self.in_catalog(name):
            return
        catalog = self.spark.catalog
        qualified_name = self.qualified(name)
        location = storage.qualify_path(self.spark, path or self.folder(name))
        catalog.createTable(qualified_name, location, file_format or self.table_format)
        if storage.has_partitions(self.spark, location):
            catalog.recoverPartitions(qualified_name)

    def refresh(self, name: str) -> None:
        """Refresh a table, or a view and its sources, so this session sees external writes."""
        catalog = self.spark.catalog
        qualified_name = self.qualified(name)
        with _catalog_lock:
            if version := self.version(name):
                self._point_at(name, version)
            elif not self.in_catalog(name):
                self.register(name)
            elif (
                comment := catalog.getTable(qualified_name).description or ""
            ).startswith(_SOURCES_PREFIX):
                for source in comment.removeprefix(_SOURCES_PREFIX).split():
                    self.refresh(source)
            catalog.refreshTable(qualified_name)

    def table(self, name: str) -> DataFrame:
        """Refresh a table or view and return its current contents."""
        with _catalog_lock:
            self.refresh(name)
            return self.spark.table(self.qualified(name))

    def read_parts(
        self, name: str, version: Version, parts: Sequence[str]
    ) -> DataFrame:
        """Read the given parts of a table version."""
        folders = [f"{self.folder(name)}/{part}" for part in parts]
        return self.spark.read.load(folders, self.table_format, version.schema)

    def stored_so_far(self, name: str, schema: StructType) -> DataFrame | None:
        """Read an append-only table by path, even after a restart. Return None if it is missing."""
        if not self.has_table(name):
            return None
        return self.spark.read.load(self.folder(name), self.table_format, schema)

    def report_rows(self, name: str) -> int:
        """Log and return the number of rows in a table or view."""
        count = self.table(name).count()
        log.info("%s holds %d rows", self.qualified(name), count)
        return count

    def replace(
        self,
        name: str,
        rows: DataFrame,
        retained_parts: Sequence[str] = (),
        step: int | None = None,
        note: str | None = None,
        bucket: Column | None = None,
        repartition: Callable[[DataFrame], DataFrame] = gather_buckets,
    ) -> DataFrame:
        """Atomically replace a table's rows and schema, and return the updated table.

        The version number is ``step``, or the next in sequence. The version holds ``retained_parts``
        plus one new part, or one new part per value of ``bucket``. When bucketing, ``repartition``
        receives the rows with :data:`BUCKET_COLUMN` added, and its result is written.
        """
        folder = self.folder(name)
        part = versions.generate_part_name()
        schema = rows.schema.toNullable()
        version_number = (
            versions.next_version_number(self.version(name)) if step is None else step
        )
        if bucket is None:
            rows.write.save(f"{folder}/{part}", self.table_format)
        else:
            bucketed_df = repartition(rows.withColumn(BUCKET_COLUMN, bucket))
            bucketed_df.write.save(
                f"{folder}/{part}", self.table_format, partitionBy=BUCKET_COLUMN
            )
        bucket_paths = storage.find(
            self.spark, f"{folder}/{part}", f"{BUCKET_COLUMN}=*"
        )
        new_parts = [f"{part}/{path.rpartition('/')[2]}" for path in bucket_paths] or [
            part
        ]
        grace_period = timedelta(
            seconds=float(self.spark.conf.get(GRACE_SETTING, _DEFAULT_GRACE_SECONDS))
        )
        version = Version(
            version_number, [*retained_parts, *new_parts], schema.toDDL(), note
        )
        versions.commit_version(self.spark, folder, version, new_parts, grace_period)
        return self.table(name)

    def update(
        self,
        name: str,
        transform: Callable[[DataFrame | None], DataFrame],
        step: int | None = None,
    ) -> DataFrame:
        """Replace a table with ``transform(existing_df)``, passing None on the first write.

        Streams pass their batch ID as ``step`` to make the update idempotent: a replayed batch is
        skipped.
        """
        latest_version = self.version(name)
        if latest_version and step is not None and step <= latest_version.number:
            return self.table(name)
        existing_df = (
            self.read_parts(name, latest_version, latest_version.parts)
            if latest_version
            else None
        )
        return self.replace(name, transform(existing_df), step=step)

    def accumulate(
        self,
        name: str,
        rows: DataFrame,
        step: int,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Append a step's rows exactly once, with tiered compaction, and return the table.

        Steps start at 0 and write one part each. Every 8th step merges the previous seven parts,
        every 64th also the seven from the next tier, and so on. This keeps the part count low and
        write amplification logarithmic. ``compact`` is applied to all rows being written.
        """
        latest_version = self.version(name)
        if latest_version and step <= latest_version.number:
            return self.table(name)
        parts = latest_version.parts if latest_version else []
        num_retained = len(latest_version.parts) if latest_version else 0
        num_steps = step + 1
        while num_steps % _FAN_IN == 0:
            num_retained = max(0, num_retained - (_FAN_IN - 1))
            num_steps = num_steps // _FAN_IN
        if parts_to_compact := parts[num_retained:]:
            rows = rows.unionByName(
                self.read_parts(name, latest_version, parts_to_compact)
            )
        return self.replace(name, compact(rows), parts[:num_retained], step)

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append rows to a table, creating it if it does not exist."""
        folder = self.folder(name)
        qualified_name = self.qualified(name)
        # Rebalance so that every task does not write a small file to every partition. Unlike
        # repartition, this still splits a skewed partition across several tasks.
        output_df = rows.hint("rebalance", partition_by) if partition_by else rows
        # Write by path, because inserting by table name ignores write options.
        writer = output_df.write.options(**storage.isolated_staging_options())
        writer.save(folder, self.table_format, "append", partition_by)
        partition_clause = (
            f"PARTITIONED BY ({_validate_identifier(partition_by)})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({rows.schema.toNullable().toDDL()}) "
            f"USING {self.table_format} {partition_clause} LOCATION {sql_literal(folder)}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(qualified_name)
        self.spark.catalog.refreshTable(qualified_name)

    def publish_view(self, name: str, query: str, sources: Sequence[str]) -> DataFrame:
        """Create or replace a view over ``sources``. Its query is re-evaluated on every read."""
        comment = sql_literal(_SOURCES_PREFIX + " ".join(sources))
        with _catalog_lock:
            for source in sources:
                self.refresh(source)
            view = self.qualified(name)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT {comment} AS {query}"
            )
            return self.spark.table(view)

    def unused_paths(self) -> list[str]:
        """List orphaned paths from superseded versions. Delete them only when no job is running."""
        folders = storage.find(self.spark, self.location, "*")
        return [
            path for folder in folders for path in versions.unused(self.spark, folder)
        ]

    def _point_at(self, name: str, version: Version) -> None:
        """Point the catalog table at ``version``. It is external, so dropping it keeps the files."""
        published_version = self._published.get(name)
        table = self.qualified(name)
        if published_version == version:
            return
        location = sql_literal(
            versions.build_parts_glob(self.folder(name), version.parts)
        )
        if self.in_catalog(name):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            if self.spark.table(table).schema.toDDL() != version.schema:
                self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({version.schema}) "
            f"USING {self.table_format} LOCATION {location}"
        )
        self._published[name] = version

"""Hot key detection and skew-aware joins.

Adaptive query execution splits skewed join partitions by compressed size. Duplicate rows compress
so well that they go undetected, so joins that may encounter them go through this module.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from lanecast.operators.rows import all_not_null
from lanecast.sources.storage import materialize

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
# Spark applies the threshold to compressed file sizes, but dimensions are measured uncompressed.
_ESTIMATED_COMPRESSION_RATIO = 4
_BYTES_PER_FIELD = 8


def busy_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Return the hot keys: non-null keys with more rows than an average shuffle partition.

    ``shards`` is the number of average-sized partitions a key needs. There are always fewer hot
    keys than partitions, so the result is safe to broadcast.
    """
    num_partitions = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = (
        df.filter(all_not_null(keys)).groupBy(*keys).agg(F.count("*").alias("_rows"))
    )
    rows_per_partition = key_counts.agg(F.sum("_rows") / num_partitions).scalar()
    num_shards = F.ceil(F.col("_rows") / rows_per_partition).cast("int")
    return key_counts.select(*keys, num_shards.alias("shards")).filter("shards > 1")


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left or anti join, salting hot keys to spread their fact rows across tasks.

    Only dimension rows with hot keys are replicated. ``key_source`` is an optional table that has
    the same hot keys as ``facts`` and is cheaper to scan.
    """
    keys = list(on)
    source_df = facts if key_source is None else key_source
    hot_keys = F.broadcast(
        busy_keys(source_df, keys).withColumnRenamed("shards", "_shards")
    )
    num_shards = F.coalesce("_shards", F.lit(1))
    # Salt by input partition ID, which separates identical rows and is stable across retries.
    # Null keys never match, so they can take any salt.
    partition_id = F.spark_partition_id()
    salt = F.when(all_not_null(keys), partition_id % num_shards).otherwise(partition_id)
    salted_facts = facts.join(hot_keys, keys, "left").select(
        *facts.columns, salt.alias("_salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("_salt")
    replicated_dim = dimension.join(hot_keys, keys, "left").select(
        *dimension.columns, all_salts
    )
    return salted_facts.join(replicated_dim, [*keys, "_salt"], how).drop("_salt")


def _parse_size_bytes(size: str) -> int:
    """Parse a Spark size string, such as '10m', '512KB' or '-1', into bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _estimate_row_bytes(df: DataFrame) -> Column:
    fixed_width = (NumericType, BooleanType, TimestampType)
    varlen_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, fixed_width)
    ]
    content = F.concat_ws("", *(F.col(name).cast("string") for name in varlen_cols))
    return F.octet_length(content) + _BYTES_PER_FIELD * (len(df.columns) + 1)


@dataclass(frozen=True)
class Dimension:
    """A materialized dimension table with one row per key, and its estimated uncompressed size."""

    rows: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def store(cls, df: DataFrame, keys: Sequence[str]) -> "Dimension":
        """Materialize ``df`` in the shared directory and estimate its size."""
        stored = materialize(df)
        return cls(
            stored, keys, stored.agg(F.sum(_estimate_row_bytes(stored))).first()[0] or 0
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        threshold = _parse_size_bytes(
            self.rows.sparkSession.conf.get(BROADCAST_SETTING)
        )
        return self.size_bytes <= threshold * _ESTIMATED_COMPRESSION_RATIO

    def join(
        self, facts: DataFrame, how: str = "inner", key_source: DataFrame | None = None
    ) -> DataFrame:
        """Join this table to ``facts``, using a broadcast join if it fits or else a salted join."""
        if self.fits_broadcast:
            return facts.join(F.broadcast(self.rows), list(self.keys), how)
        return salted_join(facts, self.rows, self.keys, how, key_source)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Materialize ``dimension`` and join ``facts`` to it many-to-one; see :class:`Dimension`."""
    return Dimension.store(dimension, on).join(facts, how, key_source)

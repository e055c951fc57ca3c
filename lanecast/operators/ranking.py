"""Ranking and row numbering without shuffling an entire table or key into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.sources.storage import materialize

Ordering = Sequence[Column | str]


def top_k(df: DataFrame, k: int, order_by: Ordering) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits at most ``k`` rows."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("position", position)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Ordering) -> DataFrame:
    """Return the first row per key by ``order_by``. Spark prunes other rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def add_row_number(
    df: DataFrame, order_by: Ordering, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` by ``order_by``, globally or per non-null ``within`` key.

    A window function would sort each key, or the whole table, in a single task. Instead, rows are
    range-partitioned, sorted and numbered within each partition, then offset by the row count of
    the preceding partitions.
    """
    sort_cols = [*within, *order_by]
    partitioned = materialize(
        # Break ties by input partition ID so that even identical rows spread across partitions.
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "_origin")
        .sortWithinPartitions(*sort_cols)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_index"),
        )
    )
    partition_stats = partitioned.groupBy(*within, "_range").agg(
        F.count("*").alias("_rows"), F.max("_index").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*within).orderBy("_range"))
    offsets = partition_stats.select(
        *within, "_range", (running_count - F.col("_last")).alias("_shift")
    )
    # Materialize the offsets so Spark knows their size before deciding to reshuffle for the join.
    return partitioned.join(materialize(offsets), [*within, "_range"]).select(
        *df.columns, (F.col("_index") + F.col("_shift")).alias("position")
    )

"""Skew-aware time series operators.

A window partitioned by key would put all rows of a hot road or corridor into one task, so the
timelines of hot keys are first split into blocks. These operators process all blocks in parallel
and then merge at most two rows per block, regardless of the key's row count. Every other key is a
single block and needs almost no merging.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions.times import floor_time, minutes_between
from lanecast.operators.rows import all_not_null
from lanecast.session import shuffle_partitions

# An aggregate function, such as F.sum or F.max, that can also merge its own partial results.
Merge = Callable[[str], Column]


def split_by_time(
    df: DataFrame,
    hot_keys: DataFrame,
    time_col: str,
    duration: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Add a ``block`` column: a time bucket for ``hot_keys`` and a constant for all other keys.

    Block size is bounded if a key has one row per timestamp. ``hot_keys`` comes from
    :func:`lanecast.operators.skew.busy_keys`, which bounds the broadcast size.
    """
    flagged = df.join(F.broadcast(hot_keys), hot_keys.drop("shards").columns, "left")
    block = F.when(F.isnotnull("shards"), F.unix_micros(floor_time(time_col, duration)))
    return flagged.select(*df.columns, F.zeroifnull(block).alias("block"))


def split_by_rank(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a ``block`` column for data in which any number of rows may share a timestamp.

    Range partitioning gives evenly sized blocks at the cost of a sampling pass and a shuffle.
    """
    return df.repartitionByRange(key, *order_by).withColumn(
        "block", F.spark_partition_id()
    )


def longest_gap(timelines: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return each key's ``last_at`` and ``longest_gap_min`` between consecutive timestamps.

    The gap is null for a key with only one distinct timestamp, even if it is duplicated.
    """
    # An explicit count stops Spark coalescing these well-compressed partitions into larger sorts.
    repartitioned = timelines.repartition(
        shuffle_partitions(timelines.sparkSession), key, "block"
    )
    previous_time = F.lag(time_col).over(
        Window.partitionBy(key, "block").orderBy(time_col)
    )
    gaps = repartitioned.withColumn("_gap", minutes_between(previous_time, time_col))
    blocks = gaps.groupBy(key, "block").agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.max("_gap").alias("_inside"),
    )
    previous_end = F.lag("last_at").over(Window.partitionBy(key).orderBy("first_at"))
    max_gap = F.nullifzero(F.max(F.greatest("_before", "_inside")))
    return (
        blocks.withColumn("_before", minutes_between(previous_end, "first_at"))
        .groupBy(key)
        .agg(F.max("last_at").alias("last_at"), max_gap.alias("longest_gap_min"))
    )


def find_runs(
    timelines: DataFrame,
    key: str,
    time_col: str,
    inside: Column,
    measures: Mapping[str, Merge],
    ties: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Find each key's runs of consecutive rows matching ``inside`` (gaps and islands).

    Each run has its ``length`` in rows, ``first_at``, ``last_at`` and ``ended_at``, the timestamp
    of the non-matching row that closed it (null while open). Each column in ``measures`` is
    aggregated over the run and its closing row. With ``keep_empty``, a non-matching row that
    closes no run becomes a run of length 0, so every row belongs to exactly one run.
    """
    aggs = {
        "first_at": F.min,
        "last_at": F.max,
        "ended_at": F.max,
        "length": F.sum,
        **measures,
    }

    def merge_segments(
        segments: DataFrame, group_by: list[str], order_by: list[str]
    ) -> DataFrame:
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        run_id = F.count("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            segments.withColumn("_run", run_id)
            .groupBy(*group_by, "_run")
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggs.items()))
        )

    row_segments = timelines.withColumns(
        {
            "first_at": F.when(inside, F.col(time_col)),
            "last_at": F.when(inside, F.col(time_col)),
            "ended_at": F.when(~inside, F.col(time_col)),
            "length": inside.cast("bigint"),
        }
    )
    block_segments = merge_segments(row_segments, [key, "block"], [time_col, *ties])
    # Only a block's first segment and its open last segment can be part of a cross-block run.
    # Interior segments stay grouped by block, where the second merge is a no-op.
    is_interior = (F.col("_run") > 0) & F.col("ended_at").isNotNull()
    should_keep = F.lit(keep_empty) | (F.col("length") > 0)
    tagged_segments = block_segments.filter(should_keep | ~is_interior).withColumn(
        "_home", F.when(is_interior, F.col("block"))
    )
    runs = merge_segments(tagged_segments, [key, "_home"], ["block", "_run"])
    return runs.filter(should_keep).select(key, *aggs)


def running_total(
    timelines: DataFrame, keys: Sequence[str], time_col: str, value: Column, alias: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, ordered by ``time_col``, as column ``alias``.

    Rows with a null key are dropped.
    """
    # The join would infer this filter on one side only. Filtering both lets them reuse a shuffle.
    timelines = timelines.filter(all_not_null(keys))
    block_totals = timelines.groupBy(*keys, "block").agg(F.sum(value).alias("_total"))
    window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = block_totals.select(
        *keys, "block", F.sum("_total").over(window).alias("_carry")
    )
    block_cumsum = F.sum(value).over(
        Window.partitionBy(*keys, "block").orderBy(time_col)
    )
    return (
        timelines.withColumn(alias, block_cumsum)
        .join(offsets.filter("_carry != 0"), [*keys, "block"], "left")
        .select(
            *timelines.columns, (F.col(alias) + F.zeroifnull("_carry")).alias(alias)
        )
    )

"""As-of join that matches each event to the latest sample at or before its timestamp."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions.times import ceil_time, floor_time
from lanecast.operators.rows import with_column_no_pushdown
from lanecast.operators.skew import lookup


def asof_join(
    events: DataFrame,
    samples: DataFrame,
    join_key: str,
    event_time_col: str,
    sample_time_col: str,
    tolerance: timedelta,
    tiebreakers: Sequence[Column] = (),
    resolution: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Join each event to the latest sample for its key within ``tolerance`` before the event time.

    Both bounds are inclusive and unmatched events are dropped. ``tiebreakers`` orders samples
    with the same timestamp. Event times must be exact multiples of ``resolution``.

    Each event is paired with at most one sample. Only the latest sample in each ``resolution``
    interval (tick) can match, so both sides are deduplicated to one row per key and tick before
    the shuffle. Those rows are merged in time order, partitioned by key and time bucket (one day,
    or ``tolerance`` if longer).
    """
    bucket_size = max(timedelta(days=1), tolerance)
    sample_cols = [name for name in samples.columns if name != join_key]

    dedup_window = Window.partitionBy(join_key, "_tick").orderBy(
        F.desc(sample_time_col), *tiebreakers
    )
    sample_buckets = F.array_distinct(
        F.array(
            floor_time("_tick", bucket_size),
            floor_time(F.col("_tick") + tolerance, bucket_size),
        )
    )
    latest_samples = (
        samples.withColumn("_tick", ceil_time(sample_time_col, resolution))
        .withColumn("_rank", F.row_number().over(dedup_window))
        .filter("_rank = 1")
        .select(join_key, "_tick", F.struct(*sample_cols).alias("_sample"))
        .withColumn("_span", F.explode(sample_buckets))
    )
    event_keys = (
        events.select(join_key, F.col(event_time_col).alias("_tick"))
        .distinct()
        .withColumn("_span", floor_time("_tick", bucket_size))
    )

    is_event = F.col("_sample").isNull()
    forward_fill_window = (
        Window.partitionBy(join_key, "_span")
        .orderBy("_tick", is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        latest_samples.unionByName(event_keys, allowMissingColumns=True)
        .withColumn(
            "_latest", F.last("_sample", ignorenulls=True).over(forward_fill_window)
        )
        .filter(
            is_event & (F.col("_latest")[sample_time_col] >= F.col("_tick") - tolerance)
        )
        .select(join_key, F.col("_tick").alias(event_time_col), "_latest.*")
    )
    timed_events = with_column_no_pushdown(
        events, event_time_col, F.col(event_time_col)
    )
    return lookup(timed_events, matches, [join_key, event_time_col])

"""Data quality checks for the weather feed: request health, landed files and freshness."""

import heapq
from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.times import minutes_between, reading_time
from lanecast.operators.readings import parse_current_conditions, filter_valid_readings
from lanecast.operators.sequences import (
    find_runs,
    longest_gap,
    split_by_rank,
    split_by_time,
)
from lanecast.operators.skew import busy_keys
from lanecast.session import shuffle_partitions
from lanecast.sources.landing import is_not_blank, parse_reading
from lanecast.sources.storage import materialize

UNUSABLE_LINES = ("malformed", "incomplete")
LINE_CLASSES = (*UNUSABLE_LINES, "late", "timely")
STALE_AFTER_MIN = 180
# High enough that the low-volume corridors in a hash slot fill only a small part of a partition.
_SLOTS_PER_PARTITION = 32


def last_files(files: DataFrame, k: int = 5) -> DataFrame:
    """Return the lexicographically largest ``k`` file names, each with the total ``file_count``.

    The listing is scanned once, and each task emits only its count and local top ``k`` names.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count, top_k = 0, []
        for batch in batches:
            count += len(batch)
            top_k = heapq.nlargest(k, top_k + batch["file_name"].to_pylist())
        yield pa.record_batch(
            {"n": [count], "names": pa.array([top_k], pa.list_(pa.string()))}
        )

    partials = files.select("file_name").mapInArrow(
        summarize_partition, "n bigint, names array<string>"
    )
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("names")), asc=False), 1, k)
    summary = partials.agg(F.sum("n").alias("file_count"), top_k.alias("names"))
    ranked = summary.select(
        F.posexplode("names").alias("index", "file_name"), "file_count"
    )
    return ranked.select(
        "file_name", (F.col("index") + 1).alias("position"), "file_count"
    )


def classify_lines(
    files: DataFrame, late_after: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Explode landed files into one row per line, with its ``line_number`` and ``line_class``.

    The class is the first match in :data:`LINE_CLASSES`, or null for a blank line; an empty file
    counts as one blank line. ``line`` holds the original text of invalid lines only.
    """
    indexed_lines = F.posexplode(F.split("content", "\r\n?|\n")).alias("index", "line")
    lines = files.select("file_name", "landed_at", indexed_lines)
    parsed = lines.withColumn(
        "reading", F.when(is_not_blank("line"), parse_reading("line"))
    )
    line_class = (
        F.when(~is_not_blank("line"), F.lit(None))
        .when(F.isnull("reading"), "malformed")
        .when(F.isnull("reading.corridor") | F.isnull("reading_time"), "incomplete")
        .when(F.col("reading_time") < F.col("landed_at") - late_after, "late")
        .otherwise("timely")
    )
    timestamped = parsed.withColumn("reading_time", reading_time("reading.ts"))
    return timestamped.withColumn("line_class", line_class).select(
        "file_name",
        (F.col("index") + 1).alias("line_number"),
        F.when(F.col("line_class").isin(*UNUSABLE_LINES), F.col("line")).alias("line"),
        "line_class",
    )


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed and incomplete lines, with their class as the ``reason``."""
    invalid_lines = lines.filter(F.col("line_class").isin(*UNUSABLE_LINES))
    return invalid_lines.withColumnRenamed("line_class", "reason")


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Count each file's non-blank lines, in total and per class."""
    return lines.groupBy("file_name").agg(
        F.count("line_class").alias("line_count"),
        *(F.count_if(F.col("line_class") == name).alias(name) for name in LINE_CLASSES),
    )


def poll_health(responses: DataFrame) -> DataFrame:
    """Summarize request outcomes and the longest run of consecutive failures per corridor."""
    outcomes = responses.select(
        "corridor",
        "fetched_at",
        "request_id",
        parse_current_conditions("body").isNull().alias("failed"),
        F.isnull("body").cast("bigint").alias("no_answer"),
    )
    timelines = split_by_rank(
        materialize(outcomes), "corridor", ["fetched_at", "request_id"]
    )
    # Each success closes exactly one (possibly empty) failure run, so the runs cover all requests.
    runs = find_runs(
        timelines,
        "corridor",
        "fetched_at",
        inside=F.col("failed"),
        measures={"no_answer": F.sum},
        ties=["request_id"],
        keep_empty=True,
    )
    success_count = F.count("ended_at")
    failure_count = F.sum("length")
    return runs.groupBy("corridor").agg(
        (success_count + failure_count).alias("requests"),
        success_count.alias("usable"),
        F.sum("no_answer").alias("no_answer"),
        (failure_count - F.sum("no_answer")).alias("bad_answer"),
        F.max("ended_at").alias("last_usable_at"),
        F.max("length").alias("longest_failure_run"),
    )


def with_freshness(
    df: DataFrame, stale_after_min: float = STALE_AFTER_MIN
) -> DataFrame:
    """Add ``age_min``, the age of each corridor's ``last_at``, and a fresh or stale ``status``.

    Age is relative to the latest reading across all corridors, so a backfill is evaluated as of
    its own event time.
    """
    age = minutes_between("last_at", df.agg(F.max("last_at")).scalar())
    status = F.when(F.col("age_min") > stale_after_min, "stale").otherwise("fresh")
    return df.withColumn("age_min", age).withColumn("status", status)


def corridor_freshness(
    readings: DataFrame, corridors: DataFrame, stale_after_min: float = STALE_AFTER_MIN
) -> DataFrame:
    """Return the latest reading's age and the longest outage for each listed or polled corridor."""
    # Counting by name would shuffle nearly every name from every input partition, so count by hash
    # slot instead. The few corridors that share a slot with a hot one are also treated as hot.
    num_slots = _SLOTS_PER_PARTITION * shuffle_partitions(readings.sparkSession)
    hashed = readings.withColumn(
        "_slot", F.pmod(F.xxhash64("corridor"), F.lit(num_slots))
    )
    hot_slots = materialize(
        busy_keys(hashed.filter(F.isnotnull("corridor")), ["_slot"])
    )

    def select_times(how: str) -> DataFrame:
        filtered = hashed.join(F.broadcast(hot_slots), "_slot", how)
        return filter_valid_readings(filtered).select(
            "_slot", "corridor", "reading_time"
        )

    # Duplicates do not affect gaps, and deduplicating costs a shuffle. It only pays off for hot
    # corridors, where duplicates of one reading would share a block and could overload its task.
    reading_times = select_times("left_anti").unionByName(
        select_times("left_semi").distinct()
    )
    timelines = split_by_time(reading_times, hot_slots, "reading_time")
    gap_stats = materialize(longest_gap(timelines, "corridor", "reading_time"))
    freshness = with_freshness(gap_stats, stale_after_min)
    listed = corridors.select("corridor", F.lit(True).alias("_listed"))
    return freshness.join(listed, "corridor", "full").select(
        "corridor",
        F.col("_listed").isNotNull().alias("listed"),
        F.col("last_at").alias("last_reading"),
        "age_min",
        "longest_gap_min",
        F.coalesce("status", F.lit("never")).alias("status"),
    )

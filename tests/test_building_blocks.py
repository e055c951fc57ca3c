"""Test the generic DataFrame operators against naive Python reference implementations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanecast.operators.asof import asof_join
from lanecast.operators.components import connected_components
from lanecast.operators.ranking import add_row_number
from lanecast.operators.sequences import (
    find_runs,
    longest_gap,
    running_total,
    split_by_rank,
    split_by_time,
)
from lanecast.operators.skew import busy_keys
from lanecast.sources.storage import materialize
from tests.builders import LARGE_TABLE_CONF, create_df, session_settings
from tests.comparison import assert_rows_equal

START = datetime(2024, 3, 1, 23)
BLOCK_DURATIONS = [timedelta(minutes=1), timedelta(minutes=7), timedelta(days=7)]


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def generate_timeline(seed: int) -> list[tuple]:
    """Generate (key, time, id, value) events with two hot keys, tied times and a single-row key."""
    rng = random.Random(seed)
    events = [
        (
            rng.choice("aaaabbc"),
            at(rng.randrange(240) / 2),
            event_id,
            rng.randrange(-3, 9),
        )
        for event_id in range(400)
    ]
    return [*events, ("lone", at(5), 400, 5)]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for key, *rest in sorted(rows):
        groups[key].append(tuple(rest))
    return groups


def build_timelines(spark, events, block):
    """Split the two hottest keys into time blocks, or range-partition all rows if block is None."""
    df = create_df(spark, events, "key string, time timestamp, id int, value bigint")
    if block is None:
        with session_settings(spark, LARGE_TABLE_CONF):
            return materialize(split_by_rank(df, "key", ["time", "id"]))
    return split_by_time(df, busy_keys(df, ["key"], 5), "time", block)


def test_only_hot_keys_are_split(spark):
    timelines_df = build_timelines(spark, generate_timeline(1), timedelta(hours=1))
    block_counts = dict(
        timelines_df.groupBy("key").agg(F.count_distinct("block")).collect()
    )
    assert (block_counts["a"], sorted(block_counts.values())) == (2, [1, 1, 2, 2])


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
def test_longest_gap_is_independent_of_block_size(spark, block):
    events = generate_timeline(1)
    expected = []
    for key, rows in group_by_key(events).items():
        timestamps = sorted({time for time, _, _ in rows})
        gaps = [
            (later - earlier) / timedelta(minutes=1)
            for earlier, later in pairwise(timestamps)
        ]
        expected.append((key, timestamps[-1], max(gaps, default=None)))
    assert_rows_equal(
        longest_gap(build_timelines(spark, events, block), "key", "time"), expected
    )


@pytest.mark.parametrize("block", [*BLOCK_DURATIONS, None])
def test_find_runs_is_independent_of_block_size(spark, block):
    events = generate_timeline(2)
    expected = []
    for key, rows in group_by_key(events).items():
        runs = [[]]
        for time, _, value in rows:
            runs[-1].append((time, value))
            if value < 0:
                runs.append([])
        for run in filter(None, runs):
            run_times = [time for time, value in run if value >= 0]
            ended_at = run[-1][0] if run[-1][1] < 0 else None
            bounds = min(run_times, default=None), max(run_times, default=None)
            expected.append(
                (key, *bounds, ended_at, len(run_times), sum(value for _, value in run))
            )
    timelines_df = build_timelines(spark, events, block)
    args = (timelines_df, "key", "time", F.col("value") >= 0, {"value": F.sum}, ["id"])
    assert_rows_equal(find_runs(*args, keep_empty=True), expected)
    assert_rows_equal(find_runs(*args), [run for run in expected if run[4] > 0])


@pytest.mark.parametrize("block", BLOCK_DURATIONS)
def test_running_total_is_independent_of_block_size(spark, block):
    events = generate_timeline(3)
    expected = [
        (
            key,
            time,
            *rest,
            sum(value for k, t, _, value in events if k == key and t <= time),
        )
        for key, time, *rest in events
    ]
    timelines_df = build_timelines(spark, events, block)
    result_df = running_total(timelines_df, ["key"], "time", F.col("value"), "total")
    assert_rows_equal(result_df.drop("block"), expected)


@pytest.mark.parametrize(
    "tolerance", [timedelta(0), timedelta(minutes=7), timedelta(days=2)]
)
def test_asof_join_matches_latest_sample_within_tolerance(spark, tolerance):
    rng = random.Random(4)
    minutes = [*range(40, 80), 1500, 2940, 2960, 6000]
    events = [(rng.choice("abz"), at(rng.choice(minutes))) for _ in range(200)] + [
        ("a", None)
    ]
    samples = [
        (rng.choice("ab"), at(rng.randrange(160, 280) / 4), number)
        for number in range(30)
    ]
    expected = []
    for key, time in events[:-1]:
        candidates = [
            (t, n) for k, t, n in samples if k == key and time - tolerance <= t <= time
        ]
        if candidates:
            expected.append((key, time, *max(candidates)))
    result_df = asof_join(
        create_df(spark, events, "key string, time timestamp"),
        create_df(spark, samples, "key string, sampled timestamp, number int"),
        "key",
        "time",
        "sampled",
        tolerance,
        [F.desc("number")],
    )
    assert expected
    assert_rows_equal(result_df, expected)


@given(st.lists(st.tuples(st.sampled_from("aab"), st.integers(0, 5)), max_size=60))
def test_row_numbers_are_consecutive_across_range_partitions(spark, rows):
    expected = [
        (key, value, row_number)
        for key, values in group_by_key(rows).items()
        for row_number, (value,) in enumerate(reversed(values), start=1)
    ]
    with session_settings(spark, LARGE_TABLE_CONF):
        df = create_df(spark, rows, "key string, value int")
        assert_rows_equal(
            add_row_number(df, [F.desc("value")], within=["key"]), expected
        )


def test_duplicate_rows_get_consecutive_row_numbers(spark):
    duplicates_df = spark.range(0, 1000, 1, 8).select(F.lit("same").alias("value"))
    with session_settings(spark, LARGE_TABLE_CONF):
        assert_rows_equal(
            add_row_number(duplicates_df, ["value"]),
            [("same", n) for n in range(1, 1001)],
        )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(300)]
    star = [("hub", f"hub{n}") for n in range(200)]
    cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("y", "x"), ("self", "self")]
    nodes_by_component = defaultdict(set)
    edges_df = create_df(spark, chain + star + cycle, "a string, b string")
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(map(len, nodes_by_component.values())) == [1, 3, 201, 301]
    assert all(component in nodes for component, nodes in nodes_by_component.items())

"""Tests for corridor freshness: duplicate readings, invalid readings and shuffle volume."""

import re
from datetime import datetime

import pytest

from lanecast import schemas
from lanecast.operators import weather_quality
from lanecast.sources.storage import materialize
from tests.builders import (
    LARGE_TABLE_CONF,
    create_df,
    reading,
    readings,
    session_settings,
)
from tests.comparison import assert_rows_equal


def listed(spark, *names):
    return create_df(spark, [{"corridor": name} for name in names], schemas.CORRIDORS)


def polls(spark, num_rows: int, corridor_expr: str, seconds_expr: str):
    """Generate readings in eight partitions from corridor and time SQL expressions over ``id``."""
    ts_expr = f"replace(string(timestamp_seconds({seconds_expr})), ' ', 'T') AS ts"
    return spark.range(0, num_rows, 1, 8).selectExpr(
        f"string({corridor_expr}) AS corridor", ts_expr
    )


@pytest.fixture
def shuffled_rows(spark, monkeypatch, capsys):
    """Return a function that counts rows shuffled by the freshness report's materialized steps."""
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    def count_shuffled_rows(readings_df) -> float:
        with session_settings(spark, LARGE_TABLE_CONF):
            weather_quality.corridor_freshness(readings_df, listed(spark))
            for df in materialized_dfs:
                df.collect()
                df.explain("formatted")
        counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        return sum(map(float, counts))

    monkeypatch.setattr(weather_quality, "materialize", materialize_spy)
    return count_shuffled_rows


def test_readings_shuffle_once_and_duplicates_are_dropped_before_shuffle(
    spark, shuffled_rows
):
    unique_df = polls(spark, 20_000, "id % 40", "id")
    duplicates_df = polls(spark, 20_000, "'stuck'", "0")
    assert 20_000 <= shuffled_rows(unique_df.union(duplicates_df)) < 25_000


def test_hot_key_detection_does_not_shuffle_every_corridor(spark, shuffled_rows):
    # Every input partition has one reading per corridor. Each corridor adds a summary row.
    assert 80_000 <= shuffled_rows(polls(spark, 80_000, "id % 10000", "id")) < 100_000


# With one shuffle partition no corridor is a hot key; with 100, all of them are.
@pytest.mark.parametrize("partitions", ["1", "4", "100"])
def test_duplicate_and_invalid_readings_do_not_affect_gaps(spark, partitions):
    rows = [
        *[reading("08:00:00", corridor="stuck")] * 20,
        reading("08:00:00.5", corridor="twice"),
        reading("08:00:00.500000", corridor="twice"),
        *[
            reading(time_str, corridor="")
            for time_str in ("12:00:00", "12:00:00.000006")
        ]
        * 2,
        *[
            reading(time_str)
            for time_str in ("12:30:00", "09:00:00", "09:00:30", "11:00:00")
        ]
        * 2,
        reading("23:00:00", corridor=None),
        reading(None, corridor="silent"),
        reading("25:00:00", corridor="unheard of"),
    ]
    corridors_df = listed(spark, "stuck", "stuck", "silent", None)
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        result = weather_quality.corridor_freshness(readings(spark, rows), corridors_df)
    expected = [
        *[("stuck", True, datetime(2024, 3, 1, 8), 270.0, None, "stale")] * 2,
        (
            "twice",
            False,
            datetime(2024, 3, 1, 8, 0, 0, 500_000),
            270 - 1 / 120,
            None,
            "stale",
        ),
        ("", False, datetime(2024, 3, 1, 12, 0, 0, 6), 30 - 1e-7, 1e-7, "fresh"),
        ("T-48 (Dale)", False, datetime(2024, 3, 1, 12, 30), 0.0, 119.5, "fresh"),
        ("silent", True, None, None, None, "never"),
        (None, True, None, None, None, "never"),
    ]
    assert_rows_equal(result, expected)

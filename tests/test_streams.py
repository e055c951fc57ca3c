"""Tests that streams match batch results regardless of micro-batch boundaries and restarts."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from lanecast import schemas, tables
from lanecast.jobs.application import publish_risk_view
from lanecast.operators.incidents import enrich_incidents, parse_incident_times
from lanecast.plans import streams_sql
from lanecast.plans.dataset import INPUT_TABLES, Dataset
from lanecast.sources import storage
from lanecast.sources.landing import stream_landed_readings
from lanecast.sources.storage import materialize
from lanecast.sources.warehouse import Warehouse
from lanecast.streaming import live, windows
from lanecast.streaming.control import RunMode, await_streams, stop_streams
from lanecast.streaming.ingest import (
    start_deduplication,
    start_ingest,
    start_quarantine,
)
from tests.builders import write_landing_file, priors, reading, readings
from tests.comparison import assert_matches_sql, assert_rows_equal


class StreamFeeder:
    """Writes the incident and reading tables as stream input: three files each, in random row order."""

    def __init__(self, dataset: Dataset, folder: Path):
        self.data, self.folder = dataset, folder
        self.roads = materialize(dataset.roads())

    def deliver(self, part: int) -> None:
        for table_name in ("incidents", "weather_readings"):
            table = pq.read_table(self.data.path(table_name))
            row_indices = random.Random(1).sample(range(len(table)), len(table))
            (self.folder / table_name).mkdir(exist_ok=True)
            pq.write_table(
                table.take(row_indices[part::3]),
                self.folder / table_name / f"{part}.parquet",
            )

    def stream(self, table_name: str = "weather_readings"):
        reader = self.data.spark.readStream.schema(INPUT_TABLES[table_name])
        return reader.option("maxFilesPerTrigger", 1).parquet(
            str(self.folder / table_name)
        )


def start_road_hours(feed, warehouse):
    incidents_df = enrich_incidents(parse_incident_times(feed.stream("incidents")))
    return windows.start_road_hours(incidents_df, feed.stream(), feed.roads, warehouse)


STREAMS = {
    "risk": (
        lambda feed, warehouse: live.start_live_risk(feed.stream(), warehouse),
        live.read_live_risk,
        streams_sql.STREAM_RISK_SQL,
    ),
    "latest": (
        lambda feed, warehouse: live.start_latest_readings(feed.stream(), warehouse),
        lambda warehouse: warehouse.table(tables.WEATHER_LATEST),
        streams_sql.STREAM_LATEST_UPSERT_SQL,
    ),
    "deduplication": (
        lambda feed, warehouse: start_deduplication(feed.stream(), warehouse),
        lambda warehouse: warehouse.table(tables.WEATHER_CLEAN).select(
            *schemas.READING_COLUMNS
        ),
        streams_sql.STREAM_DEDUP_READINGS_SQL,
    ),
    "hours": (
        lambda feed, warehouse: windows.start_hourly_weather(feed.stream(), warehouse),
        windows.read_hourly_weather,
        streams_sql.STREAM_WEATHER_WINDOWS_SQL,
    ),
    "periods": (
        lambda feed, warehouse: windows.start_risk_periods(
            feed.stream(), feed.roads, warehouse
        ),
        windows.read_risk_periods,
        streams_sql.STREAM_RISK_WINDOWS_SQL,
    ),
    "storms": (
        lambda feed, warehouse: windows.start_storms(feed.stream(), warehouse),
        windows.read_storms,
        streams_sql.STREAM_STORM_SESSIONS_SQL,
    ),
    "road_hours": (
        start_road_hours,
        windows.read_road_hours,
        streams_sql.STREAM_INCIDENT_WEATHER_SQL,
    ),
}


@pytest.fixture
def crashes(monkeypatch):
    """Return a mutable set of batch IDs that each fail once after writing, forcing a replay."""
    batch_ids_to_fail = set()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failures(writer, write_batch):
        def write_then_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id in batch_ids_to_fail:
                batch_ids_to_fail.remove(batch_id)
                raise RuntimeError("stopped before the commit")

        return original_foreach_batch(writer, write_then_fail_once)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failures)
    return batch_ids_to_fail


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, warehouse, awkward_dir, tmp_path, crashes, name
):
    start_stream, read_result, expected_sql = STREAMS[name]
    feed = StreamFeeder(Dataset(spark, awkward_dir), tmp_path)
    warehouse.replace(tables.ROAD_PRIORS, feed.data.priors())
    crashes.update({0, 1})
    for part in (0, 1):
        feed.deliver(part)
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            await_streams(start_stream(feed, warehouse))

    feed.deliver(2)
    reopened = Warehouse.open(spark, f"{warehouse.namespace}_again", warehouse.location)
    await_streams(start_stream(feed, reopened))
    assert_matches_sql(read_result(reopened), awkward_dir, expected_sql)


@pytest.fixture
def landed(spark, tmp_path):
    """Return a streaming DataFrame of the readings written to `tmp_path`."""
    return stream_landed_readings(spark, str(tmp_path))


def test_failure_before_version_commit_loses_no_data(
    landed, warehouse, tmp_path, monkeypatch
):
    def run_stream():
        await_streams(windows.start_hourly_weather(landed, warehouse))

    def fail_marker_write(*args):
        raise RuntimeError("stopped half-way")

    write_landing_file(tmp_path / "1.json", [reading("08:10:00"), reading("09:10:00")])
    run_stream()
    write_landing_file(tmp_path / "2.json", [reading("08:20:00")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="half-way"
    ):
        patch.setattr(storage, "write_marker", fail_marker_write)
        run_stream()
    run_stream()
    hourly_df = windows.read_hourly_weather(warehouse).selectExpr(
        "hour(hour_start)", "readings"
    )
    assert_rows_equal(hourly_df, [(8, 2), (9, 1)])


def test_late_reading_writes_only_affected_row(spark, landed, warehouse, tmp_path):
    def run_and_list_files() -> set[Path]:
        await_streams(windows.start_hourly_weather(landed, warehouse))
        return set(Path(warehouse.location.removeprefix("file:")).rglob("*.parquet"))

    write_landing_file(
        tmp_path / "1.json", [reading(corridor=str(i)) for i in range(500)]
    )
    initial_files = run_and_list_files()
    write_landing_file(tmp_path / "2.json", [reading(corridor="7")])
    assert (
        spark.read.parquet(*map(str, run_and_list_files() - initial_files)).count() == 1
    )
    hourly_df = spark.table(warehouse.qualified(tables.WEATHER_HOURLY))
    assert_rows_equal(hourly_df.groupBy("readings").count(), [(1, 499), (2, 1)])


def test_table_stream_reads_files_of_any_age(spark, warehouse, tmp_path):
    dataset = Dataset(spark, tmp_path)
    folder = tmp_path / "weather_readings.parquet"
    folder.mkdir()
    for file_name, file_times in (("new.parquet", None), ("old.parquet", (1, 1))):
        pq.write_table(readings(spark, [reading()]).toArrow(), folder / file_name)
        os.utime(folder / file_name, file_times)
        await_streams(start_ingest(dataset.stream("weather_readings"), warehouse))
    assert warehouse.table(tables.WEATHER_LIVE).count() == 2


def test_known_corridors_are_not_rematched(spark, warehouse, monkeypatch):
    corridor_counts = []
    original_best_match = live.best_match

    def best_match_spy(corridors, *args, **kwargs):
        corridor_counts.append(corridors.count())
        return original_best_match(corridors, *args, **kwargs)

    def upsert_and_list_files(batch_id, *corridor_names):
        rows = [
            reading(f"08:0{batch_id}:00", corridor=name, weather_code=95)
            for name in corridor_names
        ]
        return set(
            live.upsert_live_scores(
                warehouse, readings(spark, rows), batch_id
            ).inputFiles()
        )

    monkeypatch.setattr(live, "best_match", best_match_spy)
    warehouse.replace(tables.ROAD_PRIORS, priors(spark, {"T-48": 100}))
    initial_files = upsert_and_list_files(
        0, "roadless", *(f"T-48 ({i})" for i in range(99))
    )
    assert (
        len(upsert_and_list_files(1, "T-48 (7)") - initial_files)
        == 1
        < len(initial_files)
    )
    upsert_and_list_files(2, "roadless", "T-48 (new)")
    warehouse.replace(tables.ROAD_PRIORS, priors(spark, {"T-48": 500}))
    upsert_and_list_files(3, "T-48 (7)")
    assert corridor_counts == [100, 1, 101]
    score_counts_df = warehouse.table(tables.LIVE_SCORES).groupBy("risk_score").count()
    assert_rows_equal(score_counts_df, [(40, 1), (50, 100)])


def test_batch_uses_previous_priors_during_refresh(
    spark, landed, warehouse, tmp_path, monkeypatch
):
    def ingest_and_get_score(file_name, time_of_day):
        write_landing_file(tmp_path / file_name, [reading(time_of_day)])
        await_streams(live.start_live_risk(landed, warehouse))
        return warehouse.table(tables.LIVE_RISK).first().risk_score

    def run_batch_then_write_marker(*args):
        monkeypatch.undo()
        scores_during_refresh.append(ingest_and_get_score("1.json", "08:00:00"))
        return storage.write_marker(*args)

    scores_during_refresh = []
    warehouse.replace(tables.ROAD_PRIORS, priors(spark, {"T-48": 100}))
    monkeypatch.setattr(storage, "write_marker", run_batch_then_write_marker)
    warehouse.replace(tables.ROAD_PRIORS, priors(spark, {"T-48": 500}))
    assert (*scores_during_refresh, ingest_and_get_score("2.json", "09:00:00")) == (
        2,
        10,
    )


def test_late_reading_merges_two_storm_sessions(landed, warehouse, tmp_path):
    def ingest_and_get_storms(file_name, *times):
        write_landing_file(
            tmp_path / file_name,
            [reading(time_of_day, weather_code=95) for time_of_day in times],
        )
        await_streams(windows.start_storms(landed, warehouse))
        return windows.read_storms(warehouse).select("first_at", "readings")

    day = datetime(2024, 3, 1)
    session_after_gap = (day.replace(hour=6, microsecond=1), 1)
    assert_rows_equal(ingest_and_get_storms("empty.json"), [])
    assert_rows_equal(
        ingest_and_get_storms("1.json", "00:00:00", "04:00:00", "06:00:00.000001"),
        [(day, 1), (day.replace(hour=4), 1), session_after_gap],
    )
    assert_rows_equal(
        ingest_and_get_storms("2.json", "02:00:00"), [(day, 3), session_after_gap]
    )


def test_invalid_rows_are_quarantined_including_duplicates(landed, warehouse, tmp_path):
    def run_streams():
        await_streams(
            start_deduplication(landed, warehouse), start_quarantine(landed, warehouse)
        )

    write_landing_file(tmp_path / "1.json", [reading(ts="soon")] * 2)
    run_streams()
    # Delete the commit log entries so Spark treats the batch as incomplete and replays it.
    for commit_file in Path(warehouse.location.removeprefix("file:")).glob(
        "_checkpoints/*/commits/*"
    ):
        commit_file.unlink()
    write_landing_file(
        tmp_path / "2.json", [reading(corridor=None), reading(), reading()]
    )
    run_streams()
    reasons_df = warehouse.table(tables.READING_QUARANTINE).select("reason")
    assert_rows_equal(reasons_df, [("bad_ts",), ("bad_ts",), ("missing_corridor",)])
    assert warehouse.table(tables.WEATHER_CLEAN).count() == 1


def test_live_risk_reflects_new_readings_and_priors_until_stopped(
    spark, warehouse, tmp_path
):
    def ingest_and_get_alerts(file_name, row):
        write_landing_file(tmp_path / file_name, [row])
        (tmp_path / file_name).rename(landing_dir / file_name)
        query.processAllAvailable()
        return warehouse.table(tables.LIVE_ALERTS).select("corridor", "risk_score")

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream_df = stream_landed_readings(spark, str(landing_dir))
    mode = RunMode(timedelta(milliseconds=100))
    warehouse.replace(tables.ROAD_PRIORS, priors(spark, {"T-48": 100}))
    query = live.start_live_risk(stream_df, warehouse, mode)
    unrelated_query = start_ingest(stream_df, Warehouse.temporary(spark), mode)
    try:
        assert_rows_equal(
            ingest_and_get_alerts("1.json", reading(weather_code=95)),
            [("T-48 (Dale)", 42)],
        )
        warehouse.replace(tables.ROAD_PRIORS, priors(spark, {"T-48": 500}))
        expected = [("T-48 (Dale)", 50), ("T-48", 10)]
        assert_rows_equal(
            ingest_and_get_alerts("2.json", reading(corridor="T-48")), expected
        )
        assert stop_streams(warehouse) == [query.name]
        assert (query.isActive, unrelated_query.isActive) == (False, True)
    finally:
        query.stop()
        unrelated_query.stop()


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (start_ingest, tables.WEATHER_LIVE),
        (live.start_latest_readings, tables.WEATHER_LATEST),
    ],
)
def test_risk_view_reflects_updates_from_running_stream(
    spark, warehouse, tmp_path, start, table
):
    def ingest_reading(file_name, row):
        write_landing_file(tmp_path / file_name, [row])
        (tmp_path / file_name).rename(landing_dir / file_name)
        query.processAllAvailable()

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    warehouse.replace(tables.ROAD_PRIORS, priors(spark, {"T-48": 100}))
    mode = RunMode(timedelta(milliseconds=100))
    query = start(stream_landed_readings(spark, str(landing_dir)), warehouse, mode)
    try:
        ingest_reading("1.json", reading("08:00:00"))
        assert publish_risk_view(warehouse, table).first().risk_score == 2
        ingest_reading("2.json", reading("09:00:00", weather_code=45))
        assert warehouse.table(tables.CORRIDOR_RISK).first().risk_score == 27
    finally:
        query.stop()


def test_stream_with_model_cleans_up_scratch_folders(
    spark, landed, warehouse, tmp_path
):
    write_landing_file(tmp_path / "1.json", [reading()])
    warehouse.replace(tables.ROAD_PRIORS, priors(spark, {"T-48": 100}))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    await_streams(
        live.start_live_risk(
            landed, warehouse, model=lambda prompts: ["Calm."] * len(prompts)
        )
    )
    assert warehouse.table(tables.LIVE_ALERTS).first().ai_alert == "Calm."
    assert set(checkpoint_dir.iterdir()) == initial_paths

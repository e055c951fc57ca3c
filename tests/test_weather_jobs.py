"""Tests for polling, landing, ingestion, and the end-to-end application. No test uses the network."""

import io
import json
import os
import re
import time
from datetime import timedelta
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from lanecast import tables
from lanecast.jobs.application import publish_risk_view, run_application
from lanecast.jobs.monitoring import build_monitoring_report, run_monitoring
from lanecast.jobs.polling import poll_weather, start_polling
from lanecast.jobs.weather import ingest_landing, validate_landing
from lanecast.operators.weather_quality import poll_health
from lanecast.sources import storage
from lanecast.sources.folders import read_whole_files
from lanecast.sources.warehouse import Warehouse
from lanecast.sources.weather_service import (
    ServiceResponse,
    HttpTransport,
    create_corridors_df,
)
from lanecast.streaming.control import RunMode, stop_streams
from tests.builders import (
    make_incident,
    write_landing_file,
    priors,
    reading,
    readings,
    write_export,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows


def test_poll_sends_one_request_per_corridor_and_skips_only_failures(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    call_log = tmp_path / "calls"
    write_landing_file(landing_dir / "earlier.json", [reading(corridor="earlier")])
    all_null = dict.fromkeys(
        ["temperature_2m", "precipitation", "wind_speed_10m", "weather_code"]
    )
    # All responses, including the malformed one, are synthetic.
    bodies_by_lat = {
        1.0: '{"current": {"temperature_2m": -2, "precipitation": 1.5, "weather_code": 71}}',
        2.0: '{"current": {}}',
        3.0: json.dumps({"current": all_null}),
        4.0: "<html>busy</html>",
    }

    def transport(location, timeout):
        with open(call_log, "a") as log:
            log.write(f"{location['lat']} {timeout}\n")
        if location["lat"] not in bodies_by_lat:
            raise TimeoutError("too slow")
        return ServiceResponse(bodies_by_lat[location["lat"]], 200)

    coordinates = {
        "snow": (1, 8),
        "bare": (2, 8),
        "null": (3, 8),
        "html": (4, 8),
        "slow": (5, 8),
    }
    skipped_df = poll_weather(
        warehouse, create_corridors_df(spark, coordinates), transport, str(landing_dir)
    )

    assert collect_sorted_rows(skipped_df) == [
        ("html", 200, "the answer holds no current conditions"),
        ("slow", None, "TimeoutError: too slow"),
    ]
    assert sorted(call_log.read_text().splitlines()) == [
        f"{lat}.0 8.0" for lat in range(1, 6)
    ]
    ingest_landing(warehouse, str(landing_dir))
    weather_df = warehouse.table(tables.WEATHER_LIVE)
    assert_rows_equal(
        weather_df.drop("ts", "lon"),
        [
            ("earlier", 50.0, 10.0, 0.0, 0.0, 0),
            ("snow", 1.0, -2.0, 1.5, 0.0, 71),
            ("bare", 2.0, None, 0.0, 0.0, 0),
            ("null", 3.0, None, 0.0, 0.0, None),
        ],
    )
    timestamp = weather_df.filter("corridor = 'snow'").first().ts
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}", timestamp)


def test_poll_health_summarizes_poll_requests_table(spark, warehouse, tmp_path):
    def transport(location, timeout):
        if location["corridor"] == "slow":
            raise TimeoutError("too slow")
        return ServiceResponse(
            '{"current": {}}' if location["corridor"] == "fine" else "{}", 200
        )

    corridors_df = create_corridors_df(
        spark, dict.fromkeys(["fine", "empty", "slow"], (50, 8))
    )
    for _ in range(2):
        poll_weather(warehouse, corridors_df, transport, str(tmp_path))
    requests_df = warehouse.table(tables.POLL_REQUESTS)
    expected = [
        ("fine", 2, 2, 0, 0, 0),
        ("empty", 2, 0, 0, 2, 2),
        ("slow", 2, 0, 2, 0, 2),
    ]
    assert_rows_equal(poll_health(requests_df).drop("last_usable_at"), expected)
    assert requests_df.select("request_id").distinct().count() == 6
    assert requests_df.filter("(error IS NULL) != (outcome = 'landed')").isEmpty()


@pytest.mark.parametrize(
    "table", [tables.POLL_REQUESTS, tables.WEATHER_LATEST, tables.POLL_SCORES]
)
def test_monitoring_resumes_after_partial_failure(
    spark, warehouse, tmp_path, monkeypatch, table
):
    original_write_marker = storage.write_marker
    call_log = tmp_path / "calls"

    def transport(location, timeout):
        with open(call_log, "a") as log:
            log.write(f"{location['lat']:.0f} ")
        return ServiceResponse(
            ["{}", '{"current": {"weather_code": 95}}', "{}"][int(location["lat"])]
        )

    def write_marker_then_fail(spark, folder, label, number, line):
        marker_name = original_write_marker(spark, folder, label, number, line)
        if folder.endswith(table) and call_log.read_text() == "0 1 ":
            raise RuntimeError("stopped half-way")
        return marker_name

    def run_job():
        def build_corridors(poll_id):
            return create_corridors_df(spark, {"T-48": (poll_id, 8)})

        run_monitoring(
            warehouse, build_corridors, transport, str(tmp_path / "in"), 3, timedelta(0)
        )

    warehouse.replace(tables.ROAD_PRIORS, priors(spark, {"T-48": 100}))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="half-way"):
        patch.setattr(storage, "write_marker", write_marker_then_fail)
        run_job()
    run_job()
    run_job()
    assert call_log.read_text() == "0 1 2 "
    assert warehouse.table(tables.WEATHER_LIVE).count() == 1
    assert_rows_equal(
        build_monitoring_report(warehouse).select(
            "poll_id", "outcome", "risk_score", "alerted"
        ),
        [
            (0, "bad_answer", None, False),
            (1, "landed", 42, True),
            (2, "bad_answer", 42, True),
        ],
    )
    assert not spark.streams.active


def test_polling_repeats_until_namespace_streams_are_stopped(
    spark, warehouse, tmp_path
):
    def transport(location, timeout):
        return ServiceResponse('{"current": {}}')

    corridors_df = create_corridors_df(spark, {"T-48": (50, 8)})
    query = start_polling(
        warehouse, corridors_df, transport, str(tmp_path), timedelta(seconds=0.1)
    )
    deadline = time.monotonic() + 120
    while (
        len(query.recentProgress) < 2 and query.isActive and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert stop_streams(warehouse) == [query.name]
    ingest_landing(warehouse, str(tmp_path))
    assert warehouse.table(tables.WEATHER_LIVE).select("ts").distinct().count() >= 2


def test_http_transport_sends_coordinates_and_returns_error_responses():
    requests = []

    def raise_rate_limit_error(url, timeout):
        requests.append((parse_qs(urlsplit(url).query), timeout))
        raise HTTPError(url, 429, "busy", {}, io.BytesIO(b'{"error": true}'))

    transport = HttpTransport(
        "https://weather.example/forecast?plan=free", raise_rate_limit_error
    )
    assert transport({"lat": 50.5, "lon": -8.0}, 8.0) == ServiceResponse(
        '{"error": true}', 429
    )
    expected_params = {
        "plan": ["free"],
        "latitude": ["50.5"],
        "longitude": ["-8.0"],
        "current": ["temperature_2m,precipitation,wind_speed_10m,weather_code"],
    }
    assert requests == [(expected_params, 8.0)]


def test_ingestion_loads_each_file_once_and_keeps_malformed_lines(
    spark, warehouse, tmp_path
):
    write_landing_file(tmp_path / "a.json", [reading()])
    assert ingest_landing(warehouse, str(tmp_path)) == 1
    assert ingest_landing(warehouse, str(tmp_path)) == 1
    write_landing_file(tmp_path / "copy of a.json", [reading()])
    write_landing_file(tmp_path / "empty.json", [])
    # The malformed lines are synthetic.
    (tmp_path / "broken.json").write_text(
        '{"corridor": "x", "wind_kmh": "n/a"}\n\n{"corridor": "y'
    )
    assert ingest_landing(warehouse, str(tmp_path)) == 4
    assert_rows_equal(
        warehouse.table(tables.WEATHER_LIVE).select("corridor", "wind_kmh"),
        [("T-48 (Dale)", 0.0), ("T-48 (Dale)", 0.0), ("x", None), (None, None)],
    )
    assert not spark.streams.active


def test_year_old_backfilled_file_is_ingested_once(warehouse, tmp_path):
    write_landing_file(tmp_path / "new.json", [reading()])
    assert ingest_landing(warehouse, str(tmp_path)) == 1
    write_landing_file(tmp_path / "old.json", [reading()])
    os.utime(tmp_path / "old.json", (time.time() - 365 * 86_400,) * 2)
    assert [ingest_landing(warehouse, str(tmp_path)) for _ in range(2)] == [2, 2]


def test_backlog_ingestion_respects_max_files_per_batch(warehouse, tmp_path):
    for file_index in range(3):
        write_landing_file(tmp_path / "landing" / f"{file_index}.json", [reading()])
    mode = RunMode(checkpoint=str(tmp_path / "checkpoint"), max_files_per_batch=2)
    assert ingest_landing(warehouse, str(tmp_path / "landing"), mode) == 3
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]"))) == 2


def test_new_checkpoint_is_rejected_for_non_empty_table(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir / "a.json", [reading()])
    ingest_landing(warehouse, str(landing_dir))
    with pytest.raises(ValueError, match="checkpoint"):
        ingest_landing(
            warehouse, str(landing_dir), RunMode(checkpoint=str(tmp_path / "other"))
        )


def test_invalid_lines_are_quarantined_with_source_location_and_reason(
    spark, warehouse, tmp_path
):
    # The invalid lines are synthetic.
    (tmp_path / "a.json").write_text(
        f'{json.dumps(reading())}\n\nretrying\r\n{{"ts": "soon"}}'
    )
    summary_df = validate_landing(warehouse, read_whole_files(spark, str(tmp_path)))
    assert_rows_equal(summary_df, [("a.json", 3, 1, 1, 1, 0)])
    assert_rows_equal(
        warehouse.table(tables.LANDING_QUARANTINE),
        [
            ("a.json", 3, "retrying", "malformed"),
            ("a.json", 4, '{"ts": "soon"}', "incomplete"),
        ],
    )


def test_risk_view_reflects_both_source_tables_for_all_readers(
    spark, warehouse, tmp_path
):
    query = f"SELECT * FROM {warehouse.namespace}.corridor_risk"
    other_session = spark.newSession()
    other_warehouse = Warehouse.open(
        spark, f"{warehouse.namespace}_again", warehouse.location
    )

    def get_consistent_score():
        views = [
            spark.sql(query),
            other_session.sql(query),
            other_warehouse.table("corridor_risk"),
        ]
        (risk_score,) = {view.first().risk_score for view in views}
        return risk_score

    write_landing_file(tmp_path / "1.json", [reading("08:00:00")])
    ingest_landing(warehouse, str(tmp_path))
    warehouse.replace(tables.ROAD_PRIORS, priors(spark, {"T-48": 100}))
    publish_risk_view(warehouse)
    publish_risk_view(other_warehouse)
    assert get_consistent_score() == 2

    write_landing_file(tmp_path / "2.json", [reading("09:00:00", weather_code=45)])
    write_landing_file(tmp_path / "3.json", [reading("07:00:00", weather_code=95)])
    ingest_landing(warehouse, str(tmp_path))
    assert get_consistent_score() == 27

    warehouse.replace(tables.ROAD_PRIORS, priors(spark, {"T-48": 500}))
    assert get_consistent_score() == 35


def test_application_is_idempotent(spark, warehouse, tmp_path):
    write_export(tmp_path / "csv" / "a.csv", [make_incident()] * 50)
    write_landing_file(
        tmp_path / "landing" / "a.json",
        [reading(corridor="T-48 (A)"), reading(corridor="Z-99")],
    )
    new_readings_df = readings(spark, [reading(corridor="T-48 (B)", weather_code=95)])
    folders = [str(tmp_path / name) for name in ("csv", "landing", "checkpoint")]

    first_run = run_application(warehouse, *folders, new_readings=new_readings_df)
    assert list(first_run.row_counts.values()) == [50, 50, 50, 1, 3, 2]
    assert_rows_equal(
        first_run.alerts.select("corridor", "risk_score"),
        [("T-48 (A)", 1), ("T-48 (B)", 41)],
    )
    second_run = run_application(warehouse, *folders, new_readings=new_readings_df)
    assert second_run.row_counts == first_run.row_counts
    assert collect_sorted_rows(second_run.risk) == collect_sorted_rows(first_run.risk)
    assert collect_sorted_rows(
        warehouse.table(tables.CORRIDOR_RISK)
    ) == collect_sorted_rows(first_run.risk)
    assert tables.WEATHER_LIVE not in str(
        warehouse.table(tables.CURRENT_RISK).inputFiles()
    )
    assert not spark.streams.active


def test_application_failure_leaves_no_active_streams(spark, warehouse, tmp_path):
    write_landing_file(tmp_path / "landing" / "a.json", [reading()])
    (tmp_path / "a.csv").write_text("only_column\n")
    with pytest.raises(ValueError, match="lack the columns"):
        run_application(warehouse, str(tmp_path / "a.csv"), str(tmp_path / "landing"))
    assert not spark.streams.active

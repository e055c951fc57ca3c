"""Tests for the command-line interface."""

import pytest

from lanecast import cli, tables
from lanecast.plans.catalog import QUERIES
from lanecast.sources.weather_service import ServiceResponse
from tests.builders import make_incident, write_landing_file, reading, write_export
from tests.comparison import assert_rows_equal


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_query_writes_output_and_fails_if_path_exists(spark, awkward_dir, tmp_path):
    command = ["query", "row_counts", awkward_dir, "--output", str(tmp_path / "out")]
    cli.main(command)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(command)


def test_run_prints_alerts(warehouse, tmp_path, capsys):
    write_export(tmp_path / "csv" / "a.csv", [make_incident()] * 50)
    write_landing_file(tmp_path / "landing" / "a.json", [reading(weather_code=95)])
    input_args = [
        "--csv",
        str(tmp_path / "csv"),
        "--landing",
        str(tmp_path / "landing"),
    ]
    cli.main(["run", *input_args, "--namespace", warehouse.namespace])
    assert "T-48 (Dale): risk 41/100" in capsys.readouterr().out


def test_individual_jobs_run_end_to_end(warehouse, tmp_path, monkeypatch, capsys):
    def fake_fog_transport(location, timeout):
        return ServiceResponse(
            '{"current": {"weather_code": 45}}' if location["lat"] > 0 else "{}", 200
        )

    monkeypatch.setattr(cli, "HttpTransport", lambda url: fake_fog_transport)
    write_export(tmp_path / "a.csv", [make_incident()] * 50)
    (tmp_path / "corridors.csv").write_text(
        "corridor,lat,lon\nT-48 (Dale),50,8\nT-48 (Sea),-1,8\n"
    )
    namespace_args = ["--namespace", warehouse.namespace]
    landing_args = ["--landing", str(tmp_path / "landing")]
    service_args = ["--corridors", str(tmp_path / "corridors.csv"), "--url", "unused"]

    cli.main(["history", "--csv", str(tmp_path / "a.csv"), *namespace_args])
    cli.main(["upsert", "--csv", str(tmp_path / "a.csv"), *namespace_args])
    cli.main(["poll", *service_args, *landing_args, *namespace_args])
    cli.main(["ingest", *landing_args, *namespace_args])
    cli.main(["stream", "risk", "hourly", *landing_args, *namespace_args])

    assert "T-48 (Sea)" in capsys.readouterr().out
    assert warehouse.table(tables.INCIDENTS_CURRENT).count() == 1
    assert warehouse.table(tables.WEATHER_LIVE).count() == 1
    assert warehouse.table(tables.WEATHER_HOURLY).count() == 1
    alerts_df = warehouse.table(tables.LIVE_ALERTS).select("corridor", "risk_score")
    assert_rows_equal(alerts_df, [("T-48 (Dale)", 26)])

    cli.main(
        [
            "monitor",
            *service_args,
            *landing_args,
            "--polls",
            "2",
            "--wait",
            "0",
            *namespace_args,
        ]
    )
    cli.main(["health", *namespace_args])
    assert "T-48 (Sea)" in capsys.readouterr().out
    assert warehouse.table(tables.WEATHER_LIVE).count() == 2
    assert (
        warehouse.table(tables.POLL_ALERTS).filter("poll_id = 1").first().risk_score
        == 26
    )


def test_dashboard_includes_predictions_from_saved_classifiers(
    warehouse, sample_dir, tmp_path
):
    def run_command(name, *args):
        cli.main([name, *args, "--namespace", warehouse.namespace])

    incident_without_keyword = make_incident(
        description="Car struck guardrail on T-48 northbound"
    )
    write_export(tmp_path / "csv" / "a.csv", [incident_without_keyword] * 50)
    write_landing_file(tmp_path / "landing" / "a.json", [reading()])
    csv_args = [
        "--csv",
        str(tmp_path / "csv"),
        "--classifiers",
        str(tmp_path / "models"),
    ]
    landing_args = ["--landing", str(tmp_path / "landing")]
    cli.main(
        ["train", f"{sample_dir}/description_labels.parquet", str(tmp_path / "models")]
    )
    run_command("run", *csv_args, *landing_args)
    run_command("dashboard")
    assert_rows_equal(warehouse.table("category_summary"), [("Collision", 50, 10.0, 1)])
    assert_rows_equal(warehouse.table("dashboard_kpis"), [(50, 1, 1)])

    write_export(tmp_path / "csv" / "b.csv", [incident_without_keyword] * 50)
    write_landing_file(
        tmp_path / "landing" / "b.json", [reading("09:00:00", weather_code=95)]
    )
    run_command("update", *csv_args)
    run_command("ingest", *landing_args)
    run_command("dashboard")
    assert warehouse.table(tables.ROAD_PRIORS).first().observed_categories == [
        "Collision"
    ]
    assert warehouse.table("dashboard_kpis").first().max_risk_score == 42
    assert warehouse.table("precip_series").count() == 2

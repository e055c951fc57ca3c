"""Tests for streaming ingestion of incident exports."""

import pytest
from pyspark.errors import StreamingQueryException

from lanecast import tables
from lanecast.jobs.history import refresh_history
from lanecast.streaming import exports
from lanecast.streaming.control import RunMode, await_streams
from tests.builders import make_incident, write_export
from tests.comparison import assert_rows_equal


def test_exports_are_merged_exactly_once_after_crash_and_checkpoint_loss(
    warehouse, tmp_path, monkeypatch
):
    export_dir = tmp_path / "exports"

    def run_stream(**options):
        await_streams(
            exports.start_export_merges(warehouse, str(export_dir), RunMode(**options))
        )

    def failing_upsert(*args):
        raise OSError("stopped between the two merges")

    def assert_merged():
        assert_rows_equal(
            warehouse.table(tables.ROAD_PRIORS).select("incident_count"), [(6,)]
        )
        current_df = warehouse.table(tables.INCIDENTS_CURRENT).select(
            "incident_id", "source_file"
        )
        assert_rows_equal(
            current_df, [("0", "b [1].csv"), *((str(n), "a.csv") for n in range(1, 5))]
        )

    write_export(
        export_dir / "a.csv", [make_incident(incident_id=str(n)) for n in range(5)]
    )
    refresh_history(warehouse, str(export_dir))
    write_export(
        export_dir / "b [1].csv",
        [make_incident(incident_id="0", end_time="3/1/2024 9:00")],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(exports, "upsert_incidents", failing_upsert)
        run_stream()
    (export_dir / "empty.csv").touch()
    run_stream()
    assert_merged()
    run_stream(checkpoint=str(tmp_path / "anew"), max_files_per_batch=1)
    assert_merged()

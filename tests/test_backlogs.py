"""Tests for merge cost: each table is rewritten once, regardless of the export backlog size."""

import pytest
from pyspark.sql import DataFrameWriter

from lanecast import schemas, tables
from lanecast.jobs import merges
from lanecast.sources import incident_csv
from lanecast.streaming import exports
from lanecast.streaming.control import await_streams
from tests.builders import (
    LARGE_TABLE_CONF,
    create_df,
    make_incident,
    session_settings,
    write_export,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def backlog(spark, warehouse, tmp_path):
    """Seed five incidents and write five exports, each with an update, an insert and a null ID."""
    existing_df = create_df(
        spark, [make_incident(incident_id=str(n)) for n in range(5)], schemas.INCIDENTS
    )
    merges.seed_priors(warehouse, existing_df)
    merges.upsert_incidents(warehouse, existing_df)
    for name in "abcde":
        records = [make_incident(incident_id=key) for key in ("0", name, None)]
        write_export(tmp_path / f"{name}.csv", records)
    return str(tmp_path)


@pytest.fixture
def reads(monkeypatch):
    """Record the number of files passed to each read_incident_csv call."""
    file_counts = []
    original_read = incident_csv.read_incident_csv

    def read_spy(spark, paths):
        file_counts.append(len(paths))
        return original_read(spark, paths)

    monkeypatch.setattr(incident_csv, "read_incident_csv", read_spy)
    return file_counts


def test_stream_merges_backlog_in_one_write_per_table(
    warehouse, backlog, reads, monkeypatch
):
    monkeypatch.setattr(exports, "FILES_PER_READ", 2)
    await_streams(exports.start_export_merges(warehouse, backlog))
    assert reads == [2, 2, 1]
    assert_rows_equal(
        warehouse.table(tables.INCIDENTS_CURRENT).select("incident_id", "source_file"),
        [
            ("0", "e.csv"),
            *((n, None) for n in "1234"),
            *((n, f"{n}.csv") for n in "abcde"),
        ],
    )
    assert_rows_equal(
        warehouse.table(tables.ROAD_PRIORS).select("incident_count"), [(20,)]
    )
    assert warehouse.table(tables.INCIDENT_REJECTS).count() == 5
    merged_tables = (
        tables.INCIDENTS_CURRENT,
        tables.INCIDENT_REJECTS,
        tables.ROAD_TALLIES,
    )
    assert [warehouse.version(name).number for name in merged_tables] == [1, 1, 1]


def test_priors_update_merges_backlog_in_one_write(warehouse, backlog, reads):
    priors_df = merges.ingest_new_exports(warehouse, backlog, files_per_step=2)
    assert reads == [2, 2, 1]
    assert_rows_equal(priors_df.select("incident_count", "added_count"), [(20, 15)])
    assert warehouse.version(tables.ROAD_TALLIES).number == 1


def test_retry_after_partial_ingest_does_not_double_count(
    warehouse, backlog, reads, monkeypatch
):
    original_read = incident_csv.read_incident_csv

    def fail_after_first_read(spark, paths):
        if reads:
            raise OSError("stopped between two reads")
        return original_read(spark, paths)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(incident_csv, "read_incident_csv", fail_after_first_read)
        merges.ingest_new_exports(warehouse, backlog, files_per_step=2)
    priors_df = merges.ingest_new_exports(warehouse, backlog)
    assert_rows_equal(priors_df.select("incident_count", "added_count"), [(20, 15)])


def test_large_upsert_shuffles_existing_incidents_once(
    spark, warehouse, monkeypatch, capsys
):
    original_save = DataFrameWriter.save

    def explain_and_save(writer, path, *args, **options):
        if tables.INCIDENTS_CURRENT in path:
            writer._df.explain()
        original_save(writer, path, *args, **options)

    def make_incidents_df(end_time, ids):
        rows = [make_incident(incident_id=str(n), end_time=end_time) for n in ids]
        return create_df(spark, rows, schemas.INCIDENTS)

    merges.upsert_incidents(
        warehouse, make_incidents_df("9/1/2024 8:00", range(200)), buckets=4
    )
    earlier_df = make_incidents_df("8/1/2024 8:00", range(250))
    later_df = make_incidents_df("10/1/2024 8:00", range(120, 220))
    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    with session_settings(spark, LARGE_TABLE_CONF):
        current_df = merges.upsert_incidents(warehouse, earlier_df.union(later_df))
    assert_rows_equal(
        current_df.groupBy("end_time").count(),
        [("8/1/2024 8:00", 30), ("9/1/2024 8:00", 120), ("10/1/2024 8:00", 100)],
    )
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert plan.partition("FileScan")[0].count("Exchange") == 1

"""Tests for CSV export ingestion, full history refreshes and incremental merges."""

import logging

import pytest
from pyspark.sql import functions as F

from lanecast import schemas, tables
from lanecast.jobs import history, merges
from lanecast.operators.descriptions import classify_by_model
from lanecast.operators.incidents import (
    classify_by_keywords,
    enrich_by_rules,
    enrich_incidents,
    parse_incident_times,
)
from lanecast.sources import storage
from lanecast.sources.incident_csv import read_incident_csv, read_incident_exports
from lanecast.sources.warehouse import Warehouse
from tests.builders import (
    CSV_HEADER,
    create_df,
    make_incident,
    session_settings,
    write_export,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows


def raw(spark, incidents):
    return create_df(spark, incidents, schemas.INCIDENTS)


def test_csv_reader_preserves_raw_values(spark, tmp_path):
    records = ['1, 02 ,,"",x,,,"a, \\"b\\"",Rain,3,surplus', "", "#2,1"]
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join([f"{CSV_HEADER},lanes", *records]).encode()
    )
    (tmp_path / "b.csv").write_text(f"{CSV_HEADER},lanes\n")
    (tmp_path / "c.csv").touch()
    assert_rows_equal(
        read_incident_csv(spark, str(tmp_path)),
        [
            ("1", " 02 ", None, None, "x", None, None, 'a, "b"', "Rain", "3"),
            ("#2", "1", *[None] * 8),
        ],
    )


def test_multi_split_csv_read_drops_only_the_header(spark, tmp_path):
    write_export(
        tmp_path / "a.csv", [make_incident(incident_id=str(n)) for n in range(300)]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        ids_df = read_incident_csv(spark, str(tmp_path)).select("incident_id")
        assert_rows_equal(ids_df, [(str(n),) for n in range(300)])


def test_blank_and_duplicate_headers_are_read_as_separate_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER},,Weather\n1,,,,,,,,Rain,x,y\n")
    assert read_incident_csv(spark, str(tmp_path)).first()[-3:] == ("Rain", "x", "y")


def test_csv_read_fails_on_mismatched_headers(spark, tmp_path):
    write_export(tmp_path / "a.csv", [make_incident()])
    (tmp_path / "b.csv").write_text(
        ",".join(reversed(schemas.INCIDENT_COLUMNS)) + "\nRain\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_incident_csv(spark, str(tmp_path)).collect()


def test_missing_column_fails_before_any_table_is_written(warehouse, tmp_path):
    write_export(tmp_path / "good" / "a.csv", [make_incident()])
    history.store_raw(warehouse, str(tmp_path / "good"))
    (tmp_path / "bad.csv").write_text(CSV_HEADER.replace("road_inc", "road") + "\n")
    with pytest.raises(ValueError, match="road_inc"):
        history.refresh_history(warehouse, str(tmp_path / "bad.csv"))
    assert warehouse.table(tables.INCIDENTS_RAW).count() == 1


def test_refresh_rebuilds_all_tables_after_failure(warehouse, tmp_path, caplog):
    write_export(
        tmp_path / "a.csv", [make_incident()] * 5 + [make_incident(description=None)]
    )

    def failing_enricher(df):
        return df.filter(F.raise_error("the enricher broke").isNull())

    counts = history.refresh_history(warehouse, str(tmp_path))
    with pytest.raises(Exception, match="the enricher broke"):
        history.refresh_history(warehouse, str(tmp_path), failing_enricher)
    with caplog.at_level(logging.INFO, "lanecast"):
        assert history.refresh_history(warehouse, str(tmp_path)) == counts
    assert list(counts.values()) == [6, 6, 5, 1]
    assert "incidents_enriched holds 5 rows" in caplog.text
    fields = warehouse.table(tables.INCIDENTS_ENRICHED).first().extracted_fields
    assert list(fields.asDict()) == [
        "road",
        "direction",
        "severity",
        "involves_emergency_vehicles",
    ]


def test_fallback_overwrites_schema_and_keeps_null_descriptions(spark, warehouse):
    parsed_df = parse_incident_times(
        raw(spark, [make_incident(), make_incident(description=None)])
    )
    assert history.store_enriched(warehouse, parsed_df) == 1
    assert history.store_enriched(warehouse, parsed_df, fallback=True) == 2
    stored_df = warehouse.table(tables.INCIDENTS_ENRICHED)
    assert stored_df.columns == [*parsed_df.columns, "incident_category"]


def test_quarantine_stores_raw_values_and_all_failed_checks(spark, warehouse):
    rows = [
        make_incident(incident_id="fine"),
        make_incident(incident_id="twice"),
        make_incident(incident_id="twice", end_time="3/1/2024 7:00"),
        make_incident(
            incident_id=None, road_inc="", start_time=None, end_time="pending"
        ),
    ]
    history.validate_incidents(warehouse, raw(spark, rows))
    assert_rows_equal(
        warehouse.table(tables.INCIDENT_QUARANTINE).select("end_time", "failed_checks"),
        [
            ("3/1/2024 8:10", ["repeated_id"]),
            ("3/1/2024 7:00", ["negative_duration", "repeated_id"]),
            ("pending", ["missing_id", "missing_start", "bad_end"]),
        ],
    )


def test_priors_count_each_file_once_and_track_roads_below_threshold(
    spark, warehouse, tmp_path
):
    def update():
        updated_df = merges.update_priors(
            warehouse, read_incident_exports(spark, str(tmp_path))
        )
        return collect_sorted_rows(
            updated_df.select(
                "road", "incident_count", "avg_duration_min", "added_count"
            )
        )

    assert merges.seed_priors(warehouse, raw(spark, [make_incident()] * 3)).isEmpty()
    write_export(tmp_path / "a.csv", [make_incident(end_time="3/1/2024 8:20")] * 2)
    assert update() == [("T-48", 5, 14.0, 2)]
    write_export(tmp_path / "b.csv", [make_incident(end_time=None)])
    assert update() == [("T-48", 6, 14.0, 3)]
    assert update() == [("T-48", 6, 14.0, 3)]


def test_priors_update_recovers_from_interrupt_before_version_switch(
    spark, warehouse, tmp_path, monkeypatch
):
    write_marker = storage.write_marker

    def write_marker_and_interrupt(*args):
        write_marker(*args)
        raise KeyboardInterrupt

    def update(filename):
        write_export(tmp_path / filename, [make_incident()])
        return merges.update_priors(
            warehouse, read_incident_exports(spark, str(tmp_path / filename))
        )

    merges.seed_priors(warehouse, raw(spark, [make_incident()] * 5))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "write_marker", write_marker_and_interrupt)
        update("a.csv")
    assert_rows_equal(update("b.csv").select("incident_count", "added_count"), [(7, 2)])


def test_incremental_ingest_after_refresh_reads_only_new_files(
    spark, warehouse, tmp_path
):
    def enricher(df):
        return enrich_by_rules(df).withColumn("incident_category", F.lit("Debris"))

    merges.seed_priors(warehouse, raw(spark, [make_incident()] * 5))
    write_export(tmp_path / "a.csv", [make_incident()] * 500)
    history.refresh_history(warehouse, str(tmp_path), enricher)
    write_export(
        tmp_path / "b [1] %20+.csv", [make_incident(start_time="3/1/2024 1:00")]
    )
    write_export(tmp_path / "c.csv", [])
    rebuilt = Warehouse.temporary(spark)
    history.refresh_history(rebuilt, str(tmp_path), enricher)

    # Deliberately corrupt an already ingested file so the update fails if it is read again.
    (tmp_path / "a.csv").write_text("not,an,export\n")
    for _ in range(2):
        updated_df = merges.ingest_new_exports(
            warehouse, str(tmp_path), enricher, files_per_step=1
        )
        assert_rows_equal(
            updated_df.select("incident_count", "added_count"), [(501, 1)]
        )
        assert_rows_equal(
            warehouse.table(tables.ROAD_PRIORS),
            collect_sorted_rows(rebuilt.table(tables.ROAD_PRIORS)),
        )
    assert_rows_equal(
        merges.ingest_new_exports(rebuilt, str(tmp_path)).select("incident_count"),
        [(501,)],
    )


def test_single_row_upsert_rewrites_one_bucket(spark, warehouse):
    initial_df = raw(spark, [make_incident(incident_id=str(n)) for n in range(400)])
    files_before = set(
        merges.upsert_incidents(warehouse, initial_df, buckets=8).inputFiles()
    )
    current_df = merges.upsert_incidents(
        warehouse, raw(spark, [make_incident(end_time="3/9/2024 8:00")])
    )
    assert (len(files_before), len(files_before - set(current_df.inputFiles()))) == (
        8,
        1,
    )
    assert_rows_equal(
        current_df.groupBy("end_time").count(),
        [("3/1/2024 8:10", 399), ("3/9/2024 8:00", 1)],
    )


def test_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    initial_df = raw(
        spark,
        [make_incident(end_time="3/9/2024 8:00"), make_incident(incident_id="2"), {}],
    )
    write_export(
        tmp_path / "a.csv",
        [make_incident(weather="a"), make_incident(incident_id=None)] * 2,
    )
    write_export(
        tmp_path / "b.csv",
        [
            make_incident(weather="b", end_time="10/1/2024 8:00"),
            make_incident(weather="b", end_time="9/1/2024 8:00"),
            make_incident(incident_id="3"),
        ],
    )
    first_df, second_df = (
        read_incident_exports(spark, str(tmp_path / f"{name}.csv")) for name in "ab"
    )
    expected = [
        ("1", "10/1/2024 8:00", "b.csv"),
        ("2", "3/1/2024 8:10", None),
        ("3", "3/1/2024 8:10", "b.csv"),
    ]
    for batches in (
        [initial_df, first_df, second_df],
        [second_df, first_df, initial_df, first_df],
    ):
        warehouse = Warehouse.temporary(spark)
        for batch_df in batches:
            merges.upsert_incidents(warehouse, batch_df)
        current_df = warehouse.table(tables.INCIDENTS_CURRENT)
        assert_rows_equal(
            current_df.select("incident_id", "end_time", "source_file"), expected
        )
        rejects_df = warehouse.table(tables.INCIDENT_REJECTS).select("source_file")
        assert_rows_equal(rejects_df, [(None,), ("a.csv",), ("a.csv",)])


def test_only_cache_misses_are_sent_to_classifier(spark, warehouse):
    classifier_calls = []

    def classifier(descriptions_df):
        classifier_calls.append(
            sorted(row.description for row in descriptions_df.collect())
        )
        return classify_by_keywords(descriptions_df)

    def enrich(*descriptions):
        parsed_df = parse_incident_times(
            raw(spark, [make_incident(description=text) for text in descriptions])
        )
        return enrich_incidents(
            parsed_df, merges.caching_enricher(warehouse, "test", classifier)
        )

    enrich("Crash", "Crash", None)
    enrich("Crash", "crash", "Fog")
    result = enrich("Fog", "Fog", "Crash").select("incident_category")
    assert classifier_calls == [["Crash"], ["Fog", "crash"], []]
    assert_rows_equal(result, [("Collision",), ("Weather Event",), ("Weather Event",)])


def test_cache_keeps_existing_labels_and_retries_failures(spark, warehouse):
    incidents_df = raw(
        spark, [make_incident(description="a"), make_incident(description="b")]
    )

    def extend_cache(model):
        return merges.extend_cache(
            warehouse, incidents_df, "test", lambda df: classify_by_model(df, model)
        )

    extend_cache(
        lambda batch: ["Debris" if text == "a" else "no idea" for text in batch]
    )
    cache_df = extend_cache(lambda batch: ["Other"] * len(batch))
    assert_rows_equal(cache_df.drop("load"), [("a", "Debris"), ("b", "Other")])

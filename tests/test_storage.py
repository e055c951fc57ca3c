"""Tests for shared storage, warehouse namespaces, and file listing and restoration."""

import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lanecast.operators.weather_quality import last_files
from lanecast.plans.risk import corridor_risk_pooled
from lanecast.sources import storage
from lanecast.sources.folders import SHARDS, list_files, read_whole_files, restore_files
from lanecast.sources.warehouse import GRACE_SETTING, Warehouse
from tests.builders import create_df, session_settings
from tests.comparison import assert_rows_equal

ARCHIVE_SCHEMA = "file_name string, content string"


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def reopen_in_new_namespace(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse location under a new namespace with no registered tables."""
    return Warehouse.open(
        warehouse.spark, f"{warehouse.namespace}_again", warehouse.location
    )


def mock_session_without_shared_storage(master: str):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files
    assert all(checkpoint_dir in path for path in files)


def test_release_deletes_scratch_folders_but_not_inputs(spark, awkward_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    input_df = spark.read.parquet(f"{awkward_dir}/corridors.parquet")
    with storage.scratch_scope(spark) as retain:
        result_df = retain(
            storage.materialize(corridor_risk_pooled(spark, awkward_dir))
        )
    assert result_df.collect()
    storage.release(result_df, input_df)
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert input_df.collect()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(mock_session_without_shared_storage(master))


def test_local_session_falls_back_to_temp_dir():
    assert Path(
        storage.shared_folder(mock_session_without_shared_storage("local[2]"))
    ).is_dir()


def test_warehouse_rejects_invalid_sql_identifiers(spark, warehouse):
    with pytest.raises(ValueError, match="plain SQL name"):
        Warehouse.open(spark, "x; DROP TABLE y")
    with pytest.raises(ValueError, match="plain SQL name"):
        warehouse.replace("../elsewhere", spark.range(1))


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_overwrites_rows_and_schema(spark, tmp_path, table_format):
    folder = tmp_path / "it's a folder"
    warehouse = Warehouse.open(spark, f"swap_{table_format}", str(folder), table_format)
    warehouse.replace("t", spark.range(5))
    assert_rows_equal(
        warehouse.replace("t", create_df(spark, [("a", 1)], "x string, y int")),
        [("a", 1)],
    )
    assert list((folder / "t").rglob(f"*.{table_format}"))


def test_new_catalog_discovers_existing_tables(spark, warehouse):
    def create_daily_df(*rows):
        return create_df(spark, list(rows), "n int, day string").withColumn(
            "day", F.to_date("day")
        )

    warehouse.replace("plain", spark.range(2))
    warehouse.append(
        "daily", create_daily_df((1, "2024-03-01"), (2, "2024-03-02")), "day"
    )
    reopened = reopen_in_new_namespace(warehouse)
    assert reopened.table("plain").count() == 2
    assert reopened.table("daily").count() == 2
    reopened.append("daily", create_daily_df((3, "2024-03-02")), "day")
    assert_rows_equal(reopened.table("daily").select("n"), [(1,), (2,), (3,)])
    assert reopened.replace("plain", spark.range(7)).count() == 7


def test_append_does_not_commit_files_staged_by_failed_write(spark, warehouse):
    warehouse.append("t", spark.range(0, 2, 1, 1))
    folder = local(warehouse.folder("t"))
    staging_dir = folder / "_temporary" / "0" / "task_1_0001_m_000000"
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-left-over.parquet").write_bytes(
        next(folder.glob("*.parquet")).read_bytes()
    )
    warehouse.append("t", spark.range(2, 3))
    assert_rows_equal(warehouse.table("t"), [(0,), (1,), (2,)])


def make_increment_transform(spark):
    return lambda df: spark.range(1) if df is None else df.selectExpr("id + 1 AS id")


def failing(rows):
    return rows.filter(F.raise_error("stopped half-way").isNull())


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    with pytest.raises(Exception, match="stopped half-way"):
        warehouse.replace("t", failing(spark.range(9)))
    assert spark.table(warehouse.qualified("t")).count() == 2
    assert reopen_in_new_namespace(warehouse).table("t").count() == 2


def test_readers_keep_snapshot_while_other_catalogs_see_updates(spark, warehouse):
    snapshot_df = warehouse.update("counter", make_increment_transform(spark))
    reopened = reopen_in_new_namespace(warehouse)
    for value in range(3):
        assert_rows_equal(reopened.table("counter"), [(value,)])
        warehouse.update("counter", make_increment_transform(spark))
    assert_rows_equal(snapshot_df, [(0,)])


def test_cleanup_removes_only_expired_versions_from_current_run(spark, warehouse):
    folder = local(warehouse.folder("t"))
    (folder / "from_another_run").mkdir(parents=True)
    with session_settings(spark, {GRACE_SETTING: "0"}):
        for _ in range(4):
            warehouse.update("t", make_increment_transform(spark))
    remaining_names = {path.name for path in folder.glob("[!.]*")}
    assert remaining_names == {
        "from_another_run",
        "_version-3",
        *warehouse.version("t").parts,
    }
    assert warehouse.unused_paths() == [f"{warehouse.folder('t')}/from_another_run"]


def test_accumulate_is_idempotent_and_compacts_parts(spark, warehouse):
    part_counts = []
    for step in (*range(8), 7, 2, 8):
        log_df = warehouse.accumulate("log", spark.range(step, step + 1, 1, 1), step)
        part_counts.append(len(warehouse.version("log").parts))
    assert part_counts == [1, 2, 3, 4, 5, 6, 7, 1, 1, 1, 2]
    assert_rows_equal(log_df, [(step,) for step in range(9)])


def test_failed_update_preserves_previous_generation(spark, warehouse):
    for _ in range(3):
        warehouse.update("counter", make_increment_transform(spark))
    with pytest.raises(Exception, match="stopped half-way"):
        warehouse.update("counter", failing)
    assert_rows_equal(warehouse.table("counter"), [(2,)])

    reopened = reopen_in_new_namespace(warehouse)
    assert_rows_equal(reopened.table("counter"), [(2,)])
    assert_rows_equal(
        reopened.update("counter", make_increment_transform(spark)), [(3,)]
    )


def test_update_is_idempotent_per_generation(spark, warehouse):
    for generation in (0, 0, 1, 2, 2, 1):
        warehouse.update("counter", make_increment_transform(spark), generation)
    assert_rows_equal(warehouse.table("counter"), [(2,)])


@pytest.fixture(params=["mounted", "other scheme"])
def folder(request, spark, tmp_path):
    """Return `tmp_path` as a local path or as a ViewFs URI that only Spark can resolve."""
    if request.param == "mounted":
        return str(tmp_path)
    mount_table = uuid.uuid4().hex
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.parent.as_uri()
    )
    return f"viewfs://{mount_table}/data/{tmp_path.name}"


def test_restore_preserves_content_and_listing_includes_empty_files(
    spark, tmp_path, folder
):
    files = [("a b+%20=é.json", "one\r\ntwo 🚧\r\n"), ("log.json", "x\n\n")]
    for _ in range(2):
        restore_files(create_df(spark, files, ARCHIVE_SCHEMA), folder)
    (tmp_path / "empty.json").touch()
    (tmp_path / "_SUCCESS").touch()
    assert_rows_equal(
        list_files(spark, folder), [("a b+%20=é.json",), ("empty.json",), ("log.json",)]
    )
    assert_rows_equal(read_whole_files(spark, folder).drop("landed_at"), files)


def test_restore_adds_missing_trailing_newline_on_every_file_system(spark, folder):
    restore_files(
        create_df(spark, [("cut.json", "a\nb"), ("empty.json", "")], ARCHIVE_SCHEMA),
        folder,
    )
    restored_df = read_whole_files(spark, folder).drop("landed_at")
    assert_rows_equal(restored_df, [("cut.json", "a\nb\n"), ("empty.json", "\n")])


def test_file_names_spark_treats_specially_round_trip(spark, folder):
    names = [
        "_a.csv",
        ".b",
        "..",
        "e_10:00.csv",
        "x.gz",
        "[c]*{d}?.csv",
        "~41%41",
        "a._COPYING_",
    ]
    restore_files(
        create_df(spark, [(name, "x\n") for name in names], ARCHIVE_SCHEMA), folder
    )
    assert_rows_equal(
        read_whole_files(spark, folder).drop("landed_at"), [(n, "x\n") for n in names]
    )
    assert_rows_equal(list_files(spark, folder), [(name,) for name in names])


def test_file_listing_is_distributed_across_tasks(spark, tmp_path):
    archive_df = spark.range(200).selectExpr(
        "concat(100 + id, '.json') AS file_name", "'' AS content"
    )
    restore_files(archive_df, str(tmp_path))
    listing_df = list_files(spark, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == SHARDS
    assert listing_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_rows_equal(
        last_files(listing_df, 2), [("299.json", 1, 200), ("298.json", 2, 200)]
    )


@pytest.mark.parametrize("name", ["../escape.csv", "sub/file.csv", ""])
def test_restore_rejects_invalid_file_names(spark, folder, name):
    with pytest.raises(Exception, match="Not the name of a data file"):
        restore_files(create_df(spark, [(name, "x")], ARCHIVE_SCHEMA), folder)


def test_restore_does_not_overwrite_existing_file(spark, tmp_path, folder):
    (tmp_path / "a.csv").write_text("old")
    with pytest.raises(Exception, match="exists with other content"):
        restore_files(create_df(spark, [("a.csv", "new")], ARCHIVE_SCHEMA), folder)
    assert (tmp_path / "a.csv").read_text() == "old"

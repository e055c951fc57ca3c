"""Tests that each query matches its reference SQL, where one exists."""

import importlib
import importlib.util

import pytest

from lanecast.plans.catalog import QUERIES
from tests.builders import LARGE_TABLE_CONF, session_settings
from tests.comparison import assert_matches_sql


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), f"{name.upper()}_SQL", None)


WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
    )


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the DataFrames written during a test, i.e. a query's intermediate results."""
    written_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def write_spy(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return written_dfs


@pytest.mark.parametrize("name", WITH_SQL)
def test_large_scale_plan_matches_reference_sql(
    spark, awkward_dir, written, capsys, name
):
    with session_settings(spark, LARGE_TABLE_CONF):
        result = QUERIES[name](spark, awkward_dir)
        assert_matches_sql(result, awkward_dir, get_reference_sql(name))
        for df in (*written, result):
            df.explain()
    plans = capsys.readouterr().out
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert operator not in plans


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_preserves_schema_on_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    populated_result = QUERIES[name](spark, awkward_dir)
    empty_result = QUERIES[name](spark, empty_dir)
    assert populated_result.dtypes == empty_result.dtypes
    assert len(populated_result.collect()) >= max(len(empty_result.collect()), 1)

"""Scalability tests: partition skew, broadcast size limits and column pruning."""

import re
import time
from collections import Counter
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from lanecast.operators.matching import containment_join
from lanecast.operators.priors import pooled_priors
from lanecast.operators.ranking import first_per_key, add_row_number
from lanecast.operators.risk import corridor_risk
from lanecast.operators.rows import null_safe_anti_join
from lanecast.operators.skew import BROADCAST_SETTING, Dimension, busy_keys, salted_join
from lanecast.plans.catalog import QUERIES
from lanecast.sources.storage import materialize
from tests.builders import (
    LARGE_TABLE_CONF,
    enriched,
    create_df,
    make_incident,
    priors,
    session_settings,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows

# Matches the "Initial Plan" header of an adaptive plan and the lines indented below it.
INITIAL_PLAN_PATTERN = re.compile(
    r"^(.*)\+- == Initial Plan ==\n(\1   .*\n)*", re.MULTILINE
)


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final adaptive plan."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return INITIAL_PLAN_PATTERN.sub("", capsys.readouterr().out)

    return get_final_plan


def get_max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the keys are 0, a third null and the rest unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, 6000, 1, 32).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_distributes_hot_and_null_keys_without_changing_result(
    spark, facts, how
):
    dimension_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    with session_settings(
        spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        unsalted_df = facts.join(dimension_df, "key", how)
        salted_df = salted_join(facts, dimension_df, ["key"], how)
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
        assert get_max_partition_fraction(unsalted_df) > 1 / 3
        assert get_max_partition_fraction(salted_df) < 1 / 10


def test_shard_count_scales_with_key_frequency(spark):
    key_expr = "CASE WHEN id < 55 THEN 0 WHEN id < 70 THEN 1 WHEN id < 80 THEN 2 ELSE id END AS key"
    assert_rows_equal(
        busy_keys(spark.range(100).selectExpr(key_expr), ["key"], 10), [(0, 6), (1, 2)]
    )


def test_dimension_is_broadcast_only_within_threshold(spark, facts, final_plan):
    compressible_df = spark.range(100).selectExpr(
        "id AS key", "repeat('x', 1000) AS text"
    )
    dimension = Dimension.store(compressible_df, ["key"])
    assert dimension.size_bytes == 100 * 1024
    with session_settings(spark, {BROADCAST_SETTING: "25KB"}):
        assert "hashpartitioning" not in final_plan(dimension.join(facts))
    with session_settings(spark, {BROADCAST_SETTING: str(25 * 1024 - 1)}):
        assert "_salt" in final_plan(dimension.join(facts))


def test_anti_join_with_small_input_does_not_shuffle_large_table(spark, final_plan):
    columns = ["id", "if(id % 2 = 0, NULL, 1.5D) AS value"]
    small_df = spark.range(-2, 2).selectExpr(*columns)
    large_df = spark.range(10**6).selectExpr(*columns)
    unmatched_df = null_safe_anti_join(materialize(small_df), large_df)
    assert re.search(r"BroadcastHashJoin[^\n]*LeftSemi", final_plan(unmatched_df))
    assert_rows_equal(unmatched_df, [(-2, None), (-1, 1.5)])


@pytest.mark.parametrize("match", ["contains", "exact"])
def test_road_shared_by_many_corridors_triggers_skew_join(spark, final_plan, match):
    readings_df = spark.range(0, 4000, 1, 8).selectExpr(
        "concat('T-48 (', md5(string(id)), ')') AS corridor",
        "'2024-03-01T08:00:00' AS ts",
        "0D AS temp_c",
        "0D AS precip_mm",
        "0D AS wind_kmh",
        "0 AS weather_code",
    )
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with session_settings(spark, LARGE_TABLE_CONF | small_partition_conf):
        plan = final_plan(
            corridor_risk(readings_df, priors(spark, {"T-48": 5}), match=match)
        )
    assert plan.count("SortMergeJoin(skew=true)") == plan.count("SortMergeJoin") > 0


def test_containment_join_stays_fast_for_long_repetitive_names(spark):
    def time_join(length: int) -> float:
        corridor_df = create_df(spark, [("A" * length + "B",)], "corridor string")
        roads_df = priors(spark, {"AAA": 5, "A" * length: 5})
        start_time = time.monotonic()
        assert len(containment_join(corridor_df, roads_df).collect()) == 2
        return time.monotonic() - start_time

    assert 5 * time_join(10) + 2 > time_join(3000)


def test_pooled_priors_filters_empty_road_keys_before_aggregation(spark, final_plan):
    plan = final_plan(
        pooled_priors(
            enriched(spark, [make_incident(road_inc="--"), make_incident()] * 5)
        )
    )
    assert plan.rindex("Aggregate") < plan.index("Filter NOT (road_key")


def test_add_row_number_distributes_single_hot_key(spark):
    duplicates_df = spark.range(0, 4000, 1, 16).selectExpr("'key' AS key", "1 AS value")
    with session_settings(spark, LARGE_TABLE_CONF):
        assert (
            get_max_partition_fraction(
                add_row_number(duplicates_df, ["value"], within=["key"])
            )
            <= 1 / 2
        )


def test_first_per_key_drops_rows_before_shuffle(facts, final_plan):
    plan = final_plan(
        first_per_key(facts.withColumn("value", -F.col("key")), ["key"], ["value"])
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("category_share", ["description"]),
        ("hourly_histogram", ["start_time,description"]),
        ("containment_join", ["corridor", "road_inc,description"]),
        (
            "corridor_alerts",
            [
                "road_inc,description",
                "ts,corridor,temp_c,precip_mm,wind_kmh,weather_code",
            ],
        ),
        (
            "road_disruption_periods",
            ["road_inc,description", "road_inc,start_time,end_time,description"],
        ),
    ],
)
def test_queries_prune_columns_and_avoid_duplicate_scans(
    spark, awkward_dir, final_plan, name, scans
):
    plan = final_plan(QUERIES[name](spark, awkward_dir))
    actual_scans = re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+", "", plan))
    assert sorted(actual_scans) == scans


def simulate_executor_loss(spark) -> None:
    """Simulate a lost executor by unregistering the first map output of every shuffle."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    for shuffle_id in tracker.shuffleStatuses().keySet().mkString(" ").split():
        # Shuffles from earlier tests can be cleaned up at any moment.
        with suppress(Py4JJavaError):
            tracker.unregisterMapOutput(int(shuffle_id), 0, shuffle_server_id)


@pytest.mark.parametrize("name", ["risk_components", "poll_health", "precip_series"])
def test_partition_id_salts_and_blocks_tolerate_partial_recomputation(
    spark, sample_dir, name
):
    with session_settings(spark, LARGE_TABLE_CONF):
        result_df = QUERIES[name](spark, sample_dir)
        expected = Counter(result_df.collect())
        get_epoch = (
            spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().getEpoch
        )
        initial_epoch = get_epoch()
        simulate_executor_loss(spark)
        assert get_epoch() > initial_epoch
        assert Counter(result_df.collect()) == expected

"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from tests.builders import get_executed_plan
from tests.comparison import QUERIES
from trialhouse.operators import balance, timeline
from trialhouse.schemas import LOAD_ROWS_SCHEMA


@pytest.fixture
def plan(spark, configure, data_root):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_executed_plan(
        QUERIES[name](spark, str(data_root / "sf0.001"))
    )


def test_mart_prunes_unused_columns(plan):
    assert "ReadSchema: struct<condition:string,start_date:string>" in plan(
        "cancer_starts_monthly"
    )


def test_dashboard_filter_is_pushed_down_without_shuffle(plan):
    plan_text = plan("filter_trials")
    assert "GreaterThanOrEqual(start_date,2022-01-01)" in plan_text
    assert "Exchange" not in plan_text


@pytest.mark.parametrize("name", ["recent_trials", "top_countries", "country_facet"])
def test_top_n_avoids_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_dashboard_scans_snapshot_twice_after_computing_facets(plan):
    assert plan("dashboard_refresh").count("trials.parquet") == 2


def test_top_n_per_group_applies_partial_limit_before_shuffle(plan):
    assert re.search("WindowGroupLimit.*Partial", plan("top_conditions_by_country"))


@pytest.mark.parametrize("name", ["page_chain_audit", "document_shape_audit"])
def test_page_bodies_are_parsed_once(plan, name):
    assert plan(name).count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    [
        "saved_filter_matches",
        "search_hit_counts",
        "registry_search_replay",
        "select_cohort",
        "dashboard_refresh",
        "daily_status_counts",
        "starts_trend_by_country",
        "country_pairs",
        "approx_frequent_conditions",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan(name)
    )


@pytest.fixture
def nothing_is_small(configure):
    """Disable broadcasts and lower AQE thresholds so small inputs get large-scale join plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
            balance.MAX_BROADCAST_ROWS_SETTING: "0",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_optimization_applies_between_aggregations(
    spark, nothing_is_small, how
):
    ids_df = spark.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS k", "hash(id) AS v")
    lookup_df = spark.range(50_000).groupBy(col("id").alias("k")).count()
    joined_df = balance.join_lookup(skewed_df, lookup_df, "k", how)
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("k").agg(F.max(F.hash(*joined_df.columns)))
    )


@pytest.mark.parametrize("size, is_small", [(5, True), (6, False)])
def test_broadcast_respects_row_limit(spark, configure, size, is_small):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({balance.MAX_BROADCAST_ROWS_SETTING: "5"})
    df, keys_df = spark.range(100), spark.range(size)
    assert (
        "Broadcast"
        in get_executed_plan(df.join(balance.broadcast_if_small(keys_df), "id"))
    ) == is_small
    assert balance.filter_by_keys(df, keys_df, "id").count() == size


@pytest.mark.parametrize(
    "min_rows", ["1000", "50"], ids=["whole sample", "thinned sample"]
)
def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark, configure, min_rows):
    configure({timeline.MIN_SLICE_ROWS_SETTING: min_rows})
    df = spark.range(96_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 999)) AS k",
        "timestamp_micros(7) AS at",
        "id",
    )
    window = timeline.SkewAwareWindow.of(df, "k", ["at", "id"])
    slice_sizes = [
        row["count"] for row in window.sliced.groupBy("k", "_slice").count().collect()
    ]
    assert sum(slice_sizes) == 32_000
    assert max(slice_sizes) < 6_000


@pytest.mark.parametrize(
    "key", ["if(id % 3 = 0, -1, id % 9999)", "id % 9999"], ids=["hot", "even"]
)
def test_skew_aware_window_partition_sizes_are_bounded(spark, configure, key):
    configure(
        {balance.TASK_ROWS_SETTING: "3000", timeline.MIN_SLICE_ROWS_SETTING: "500"}
    )
    df = spark.range(96_000).selectExpr(f"{key} AS k", "id")
    numbered_df = (
        timeline.SkewAwareWindow.of(df, "k", ["id"])
        .annotate(n=timeline.count_preceding())
        .rows()
    )
    by_partition = numbered_df.select("n", spark_partition_id().alias("task")).groupBy(
        "task"
    )
    partition_sizes = [
        row[1] for row in by_partition.agg(count_if(col("n") >= 0)).collect()
    ]
    assert sum(partition_sizes) == 96_000
    assert max(partition_sizes) < 6_000


def test_skips_repartition_when_input_has_enough_partitions(spark):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert balance.repartition_if_needed(df) is df

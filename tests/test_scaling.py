"""Tests that physical plans scale to large, skewed inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from beaconry.functions.time import Span
from beaconry.operators.relational import aggregate, skew_join
from beaconry.operators.sequences import assign_slices, with_context
from beaconry.plans import catalog
from beaconry.plans.warehouse import Warehouse
from tests.support import configured, get_sample_data_dir

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, get_sample_data_dir("sf0.001"), tmp_path)


@pytest.mark.parametrize(
    "table",
    [
        catalog.DEVICE_AUDIT,
        catalog.MOVEMENTS,
        catalog.RECEIVER_SITES,
        catalog.CONFIRMATIONS,
    ],
    ids=lambda t: t.name,
)
def test_pattern_range_and_spatial_joins_are_equi_joins_without_forced_broadcast(
    spark, warehouse, table
):
    with configured(spark, NO_BROADCAST_SETTINGS):
        assert not re.search(
            "Cartesian|NestedLoop|Broadcast|Python|Arrow",
            get_executed_plan(table.derive(warehouse)),
        )


def test_refresh_pushes_down_filters_and_prunes_columns(spark, warehouse):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            catalog.RECORDS.derive(
                warehouse, Span("2025-04-02T10:00", "2025-04-02T11:00")
            )
        )
    (pushed_filters,), (columns,) = re.findall(
        r"PushedFilters: (.*), ReadSchema", plan
    ), re.findall("ReadSchema: (.*)", plan)
    assert all(
        predicate in pushed_filters
        for predicate in (
            "GreaterThanOrEqual(ts",
            "LessThan(ts",
            "EqualTo(plausibility,0)",
        )
    )
    assert "location" not in columns and "unparsed" not in columns


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "xxhash64(id) AS value"
    )
    joined_df = skew_join(df, aggregate(df, ["key"], "min(value) AS least"), ["key"])
    result_df = aggregate(joined_df, ["key"], "count_if(value > least) AS others")
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, NO_BROADCAST_SETTINGS | skew_settings):
        assert max(row.others for row in result_df.collect()) == 99_999
    assert "SortMergeJoin(skew=true)" in get_executed_plan(result_df)


@pytest.mark.parametrize("micros_apart", [1, 10_000_000])
def test_single_key_history_is_distributed_across_tasks(spark, micros_apart):
    history_df = spark.range(200_000).selectExpr(
        "'hot' AS key", f"timestamp_micros(id * {micros_apart}) AS ts"
    )
    history_df = assign_slices(history_df, ["key"], "ts", slice_rows=500)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df, window = with_context(history_df, ["key"], ["ts"], before=1)
        tasks_df = df.selectExpr(
            "own", f"lag(ts) OVER {window} AS previous"
        ).selectExpr("*", "spark_partition_id() AS task")
        partition_sizes = [
            row.n
            for row in aggregate(
                tasks_df.filter("own"), ["task"], "count(previous) AS n"
            ).collect()
        ]
    assert sum(partition_sizes) == 199_999
    assert max(partition_sizes) < sum(partition_sizes) / 5

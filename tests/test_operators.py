import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from promolake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_null_safe,
    lookup_join,
    with_lookup_columns,
)
from promolake.operators.ordering import (
    BLOCK_COLUMN,
    sort_into_blocks,
    with_row_number,
    with_running_total,
)
from promolake.operators.partitions import partition_filter
from promolake.session import create_local_dataframe
from tests.helpers import assert_same_rows, get_executed_plan, settings

N_ROWS = 12_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows are exact duplicates with key 7 and 10% have a null key."""
    is_duplicate = F.col("id") % 2 == 0
    key = F.when(is_duplicate, 7).when(F.col("id") % 10 != 1, F.col("id") % 1500)
    value = F.when(is_duplicate, 1).otherwise(F.col("id"))
    return spark.range(N_ROWS, numPartitions=48).select(
        key.alias("key"), value.alias("value")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(1000).select(
        F.nullif("id", F.lit(0)).cast("int").alias("key"),
        (F.col("id") * 2).alias("found"),
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_on_a_cluster, skewed, lookup, how):
    assert_same_rows(
        lookup_join(skewed, lookup, ["key"], how),
        join_null_safe(skewed, lookup, ["key"], how).toArrow(),
    )


def test_salted_join_spreads_hot_key_across_partitions(as_on_a_cluster, skewed, lookup):
    assert largest_task_share(join_null_safe(skewed, lookup, ["key"], "left")) > 0.5
    assert largest_task_share(lookup_join(skewed, lookup, ["key"], "left")) < 0.25


def test_lookup_is_broadcast_only_within_threshold(
    spark, as_on_a_cluster, skewed, lookup
):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "100000"}):
        assert "BroadcastHashJoin" in get_executed_plan(
            lookup_join(skewed, lookup, ["key"])
        )
        assert not fits_broadcast(lookup.withColumn("text", F.repeat(F.lit("x"), 100)))
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert "Broadcast" not in get_executed_plan(
            lookup_join(skewed, lookup, ["key"])
        )


@pytest.mark.parametrize(
    "n_keys, limit, join",
    [
        (20, "100000", None),
        (400, "100000", "BroadcastHashJoin"),
        (20, "100", "SortMergeJoin"),
    ],
)
def test_lookup_values_match_across_join_strategies(
    spark, as_on_a_cluster, skewed, n_keys, limit, join
):
    entries = [
        (name, key, f'"{name}" \\ é😀 {key}')
        for name in ("a", "b")
        for key in range(n_keys)
    ]
    code_lists = create_local_dataframe(
        spark, entries, "list string, key bigint, value string"
    )
    lookup_specs = {"in_a": ("a", F.col("key")), "in_none": ("c", F.col("key"))}
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        actual = with_lookup_columns(skewed, code_lists, lookup_specs)
    assert set(re.findall(r"\w+Join", get_executed_plan(actual))) == (
        {join} if join else set()
    )
    expected_values = {key: value for name, key, value in entries if name == "a"}
    assert_same_rows(
        actual, [(*row, expected_values.get(row.key), None) for row in skewed.collect()]
    )


def test_sort_splits_duplicate_rows_across_blocks(as_on_a_cluster, skewed):
    blocks = sort_into_blocks(skewed, ["key"])
    assert largest_task_share(blocks) < 0.25
    assert blocks.filter("key = 7").select(BLOCK_COLUMN).distinct().count() > 2


def test_row_numbers_match_global_window(as_on_a_cluster, skewed):
    order_by = [F.desc_nulls_first("key"), "value"]
    expected = skewed.withColumn("no", F.row_number().over(Window.orderBy(*order_by)))
    assert_same_rows(with_row_number(skewed, order_by, "no"), expected.toArrow())


def test_running_totals_match_partitioned_window(as_on_a_cluster, skewed):
    df = skewed.withColumn("place", F.monotonically_increasing_id())
    group_window = Window.partitionBy("key")
    running_window = group_window.orderBy(F.desc("place"))
    expected = df.withColumns(
        {
            "running_total": F.sum("value").over(running_window),
            "group_total": F.sum("value").over(group_window),
        }
    )
    assert_same_rows(
        with_running_total(df, ["key"], [F.desc("place")], "value"), expected.toArrow()
    )


@pytest.mark.parametrize("values", [[], [None], [1], [2, None]])
def test_partition_filter_is_never_null(spark, values):
    df = spark.range(3).select(F.nullif("id", F.lit(0)).alias("part"))
    expected = [(part, part in values) for part in (None, 1, 2)]
    assert_same_rows(df.select("part", partition_filter("part", values)), expected)


def test_salted_join_preserves_columns_with_special_names(
    spark, lookup, as_on_a_cluster
):
    df = (
        spark.range(3, 4)
        .selectExpr("id", "1", "2", "5")
        .toDF("key", "a.b", "back`tick", "_salt")
    )
    assert_same_rows(lookup_join(df, lookup, ["key"]), [(3, 1, 2, 5, 6)])

"""Tests for the utilities that keep partitions balanced and jobs restartable on large, skewed tables."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, spark_partition_id

from creditloom.operators.joins import lookup_join
from creditloom.operators.ordering import OrderedRows
from creditloom.plans import evaluation, exploration, features, scoring
from creditloom.workspace import (
    MAX_ROWS_PER_TASK,
    checkpoint_with_count,
    run_concurrently,
    output_folder,
    shared_folder,
    compute_task_count,
)
from tests.helpers import assert_same_rows, physical_plan


def largest_task_share(df):
    partition_sizes = [
        row["count"]
        for row in df.checkpoint().groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_ordered_rows_match_window_functions(table, either_size, groups):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "hot", "hot", f"rare{key}"]), key, rng.randrange(9))
        for key in range(300)
    ]
    df = table("g string, key int, w bigint", rows)
    ordered = OrderedRows(df, groups, ["key"])
    actual = ordered.with_running_totals("w", extending=ordered.with_neighbours("key"))
    window = Window.partitionBy(*groups).orderBy("key")
    expected = df.select(
        "key",
        (F.sum("w").over(window) - col("w")).alias("w_before"),
        F.sum("w").over(Window.partitionBy(*groups)).alias("w_total"),
        lag("key").over(window).alias("previous"),
        lead("key").over(window).alias("next"),
    )
    assert_same_rows(
        actual.selectExpr(
            "key", "w_before", "w_total", "previous.key previous", "next.key next"
        ),
        expected,
    )


def test_single_group_sort_is_distributed_across_partitions(spark, as_if_large):
    ordered = OrderedRows(
        spark.range(20_000).selectExpr("0 AS g", "0.5 + id * 1e-15 AS key", "1 AS w"),
        ["g"],
        ["key"],
    )
    assert largest_task_share(ordered.with_running_totals("w")) < 0.35


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize("row_count", [None, "n"])
def test_lookup_join_matches_left_join(spark, either_size, key_type, row_count):
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 7 > 0 THEN id END"
    df = spark.range(3_000).selectExpr(
        "id", f"CAST({key_expr} AS {key_type}) AS `the key`"
    )
    odd_ids_df = spark.range(1, 40_000, 2)
    lookup_df = odd_ids_df.selectExpr(
        f"CAST(id AS {key_type}) AS `the key`", "-id AS n", "nullif(id, 1) AS v"
    )
    expected = df.join(lookup_df, "the key", "left").select("id", "the key", "n", "v")
    assert_same_rows(lookup_join(df, lookup_df, ["the key"], row_count), expected)


def test_lookup_join_avoids_skew_from_hot_and_null_keys(spark, as_if_large, settings):
    df = spark.range(60_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(60_000).selectExpr("id AS key", "id AS value")
    with settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        joined_df = lookup_join(df, lookup_df, ["key"])
        assert "SortMergeJoin" in physical_plan(joined_df)
        assert largest_task_share(joined_df) < 0.08


def test_lookup_join_broadcasts_only_small_tables(spark):
    df = spark.range(10).selectExpr("id AS key")
    assert "Exchange hashpartitioning" not in physical_plan(
        lookup_join(df, df.withColumn("v", lit("a")), ["key"])
    )
    wide_df = spark.range(100).selectExpr("id AS key", "repeat('a', 1000000) AS v")
    assert "TakeOrderedAndProject" in physical_plan(
        lookup_join(df, wide_df, ["key"], row_count="key")
    )


@pytest.mark.parametrize(
    "job",
    [
        exploration.profile_report,
        exploration.category_counts,
        exploration.amount_density,
        exploration.corr_spearman,
        features.training_matrix,
        evaluation.roc_curve,
        scoring.explain_logistic_scores,
    ],
    ids=lambda job: job.__name__,
)
def test_plans_have_no_cross_joins_or_row_wise_python_udfs(
    spark, sample_dir, as_if_large, job
):
    plan = physical_plan(job(spark, sample_dir))
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = physical_plan(features.customer_aggregates(spark, sample_dir))
    assert (
        "ReadSchema: struct<transaction_id:bigint,customer_id:bigint,amount:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_top_categories_are_limited_before_shuffle(spark, sample_dir):
    assert "row_number(), 4, Partial" in physical_plan(
        exploration.top_categories(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "absent",
    ["creditloom.workspace.pickle", "pyspark.sql.classic.dataframe.DataFrame.agg"],
)
def test_checkpoint_counts_in_one_pass_or_falls_back_to_aggregation(
    spark, monkeypatch, absent
):
    monkeypatch.setattr(absent, None)
    assert checkpoint_with_count(spark.range(7))[1] == 7


def test_task_count_caps_rows_per_task_regardless_of_cluster_size(spark):
    assert [
        compute_task_count(spark, row_count)
        for row_count in (0, 1_000, 600_000, 10_000_000)
    ] == [1, 1, 3, 4]
    assert compute_task_count(spark, 10**12) == 10**12 // MAX_ROWS_PER_TASK


def test_output_folder_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_path = output_folder(spark, "job")
    second_path = output_folder(spark, "job")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(yarn_session)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])

"""Tests that skewed groups are distributed across tasks and that task retries do not affect results."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from creditloom.llm.mixing import cycle_schedules, assign_positions
from creditloom.llm.simhash import NearDuplicates
from creditloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import row_multiset, prose
from tests.test_scale import largest_task_share

MULTI_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_assign_positions_avoids_skew_on_single_source(spark, settings):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'only' AS source", "1 AS size"
    )
    with settings(MULTI_PARTITION_SETTINGS):
        assert (
            largest_task_share(
                assign_positions(docs_df, cycle_schedules(docs_df, [(1,)]))
            )
            < 0.25
        )


def test_substring_dedup_avoids_skew_on_identical_documents(spark, settings):
    duplicates_df = spark.range(4_000).select(
        col("id").alias("doc_id"), lit(prose(60, 1)).alias("text")
    )
    with settings(MULTI_PARTITION_SETTINGS):
        deduped_df = remove_repeated_passages(
            duplicates_df, block_bytes=100_000
        ).checkpoint()
    assert largest_task_share(deduped_df) < 0.25
    assert row_multiset(deduped_df.filter("text != ''"), "doc_id") == {(0,): 1}


@pytest.mark.parametrize(
    "operator", [lambda df: NearDuplicates(df).deduplicated(), remove_repeated_passages]
)
def test_results_are_correct_after_task_retries(documents, operator):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("A failure made up for the test.")

    docs_df = documents([(i, prose(60, i % 7)) for i in range(40)])
    result_df = operator(docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema))
    assert row_multiset(
        result_df.filter("text != ''"), "doc_id", "text"
    ) == row_multiset(docs_df.filter("doc_id < 7"), "doc_id", "text")

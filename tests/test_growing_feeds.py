"""Incremental jobs that are resumed after their input has grown, and the cost of each of their batches."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from creditloom.operators.incremental import CustomerAggregateStore, FeatureStore
from creditloom.operators.joins import bucketed_lookup_join, prefilter_by_keys
from creditloom.plans import features, features_sql, scoring_sql, streams, streams_sql
from creditloom.sources.bucketed import read_bucketed, save_bucketed
from creditloom.sources.store import KeyedStore
from creditloom.sources.tables import read_table
from creditloom.workspace import run_concurrently
from tests.helpers import assert_matches_sql, assert_same_rows, physical_plan
from tests.odd_tables import write_table

EXPECTED_SQL_BY_JOB = {
    features.customer_aggregates_upsert: features_sql.AGGREGATES_WITH_FEED,
    features.feature_table_upsert: features_sql.CORRECTED_FEATURE_TABLE,
    streams.stream_customer_aggregates: streams_sql.FEED_AGGREGATES,
    streams.stream_rfm: streams_sql.RFM_WITH_FEED,
    streams.stream_daily_profile: streams_sql.DAILY_FEED_PROFILE,
    streams.stream_score_payments: streams_sql.DELIVERY_SCORES,
    streams.score_requests_stream: scoring_sql.VERSIONED_REQUEST_SCORES,
    streams.stream_hourly_scoring_report: streams_sql.HOURLY_SCORING_REPORT,
}
LOGS = ("payment_feed.parquet", "score_requests.parquet")


@pytest.fixture
def deliver(odd_dir, tmp_path):
    """Adds some of the six numbered parts of each log to a data folder, and returns the folder."""
    folder = shutil.copytree(
        odd_dir, tmp_path / "data", ignore=shutil.ignore_patterns(*LOGS)
    )

    def with_parts(*numbers):
        for log in LOGS:
            rows = pq.read_table(Path(odd_dir, log))
            (folder / log).mkdir(exist_ok=True)
            for number in numbers:
                # Parquet statistics leave NaN out, from which DuckDB would conclude that there is none.
                pq.write_table(
                    rows[number::6],
                    folder / log / f"part-{number}.parquet",
                    write_statistics=False,
                )
        return str(folder)

    return with_parts


def shuffled_rows(df):
    """Run the table's plan and count the rows that its shuffles wrote."""

    def under(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec" or kind.endswith("QueryStageExec"):
            return under(
                node.plan() if kind.endswith("QueryStageExec") else node.executedPlan()
            )
        own = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if kind == "ShuffleExchangeExec"
            else 0
        )
        return own + sum(
            under(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return under(df._jdf.queryExecution().executedPlan())


def test_resumed_jobs_take_in_every_new_file_even_one_that_sorts_first(
    spark, deliver, tmp_path
):
    def resume(job, data_dir):
        assert_matches_sql(
            job(spark, data_dir, tmp_path / job.__name__, batches=2),
            EXPECTED_SQL_BY_JOB[job],
            data_dir,
        )

    for parts in ([3], [4], [0], [1, 2, 5]):
        data_dir = deliver(*parts)
        run_concurrently(
            spark, [partial(resume, job, data_dir) for job in EXPECTED_SQL_BY_JOB]
        )


@pytest.mark.parametrize(
    "job", [features.customer_aggregates_upsert, streams.score_requests_stream]
)
def test_a_changed_or_missing_file_stops_the_job(spark, deliver, tmp_path, job):
    data_dir = deliver(0, 1)
    job(spark, data_dir, tmp_path / "out", batches=1)
    with pytest.raises(ValueError, match="part-1.parquet has changed or gone"):
        job(spark, deliver(1), tmp_path / "out")
    for log in LOGS:
        Path(data_dir, log, "part-0.parquet").unlink()
    with pytest.raises(ValueError, match="part-0.parquet has changed or gone"):
        job(spark, data_dir, tmp_path / "out")


def test_fences_survive_a_restart_with_another_history(
    spark, odd_dir, deliver, tmp_path
):
    streams.stream_daily_profile(spark, deliver(0), tmp_path / "out")
    write_table(deliver(), "payments", [])
    resumed = streams.stream_daily_profile(
        spark, deliver(1, 2, 3, 4, 5), tmp_path / "out", batches=1
    )
    assert_matches_sql(resumed, streams_sql.DAILY_FEED_PROFILE, odd_dir)


@pytest.mark.parametrize("kind", [CustomerAggregateStore, FeatureStore])
def test_a_merge_shuffles_its_batch_and_not_the_history(
    spark, odd_dir, as_if_large, tmp_path, monkeypatch, kind
):
    feed = read_table(spark, odd_dir, "payment_feed")
    number = explode(sequence(lit(1), lit(30_000).cast("long")))
    history = (
        read_table(spark, odd_dir, "payments")
        .limit(1)
        .withColumn("transaction_id", number)
    )
    store, shuffled = kind(spark, str(tmp_path)), []
    store.load_history(
        history.withColumn(
            "customer_id", expr("IF(transaction_id % 3 = 0, 7, transaction_id)")
        )
    )
    store.merge("first", feed.filter("delivery_id < 930"))

    def measure(self, batch, **changes):
        shuffled.extend(map(shuffled_rows, changes.values()))
        shuffled.extend(
            shuffled_rows(self.read(table, keys=rows))
            for table, rows in changes.items()
        )

    monkeypatch.setattr(KeyedStore, "commit", measure)
    store.merge("second", feed.filter("delivery_id >= 930"))
    assert 0 < sum(shuffled) < 3_000


def test_a_lookup_in_buckets_neither_shuffles_nor_sorts_the_stored_table(
    spark, as_if_large, tmp_path
):
    path = str(tmp_path / "it's 100%")
    known = spark.range(20_000).selectExpr("id AS key", "-id AS n")
    save_bucketed(known, path, "key")
    rows = spark.range(300).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id * 100, 100)) AS key"
    )
    found = bucketed_lookup_join(rows, read_bucketed(spark, path), "key", "n")
    assert shuffled_rows(found) == 300 and "Sort" not in physical_plan(found)
    assert_same_rows(found, rows.join(known, "key", "left").select("id", "key", "n"))
    assert spark.catalog.listTables() == []


def test_narrowing_keeps_every_wanted_key_and_few_others(spark):
    kept = {
        row.id
        for row in prefilter_by_keys(
            spark.range(200_000), spark.range(0, 200_000, 10), "id"
        ).collect()
    }
    assert kept >= set(range(0, 200_000, 10)) and len(kept) < 20_200

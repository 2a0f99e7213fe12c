"""Streaming jobs that replay logged tables and stop once all available data is processed.

Each job returns its output table. When rerun with the same ``output_dir``, it resumes from its checkpoint and processes
any new files in its source table. To run a job continuously on a live source, build it from
:mod:`creditloom.streaming.jobs` and call ``start(every=...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import AMOUNT, CUSTOMER_ID
from creditloom.models.registry import BEST_MODEL, PRODUCTION, ModelRegistry
from creditloom.operators.distribution import QUARTILES, Distribution, with_fences
from creditloom.operators.features import aggregate_customers
from creditloom.operators.rfm import (
    add_recency_column,
    combine_activity,
    customer_activity,
)
from creditloom.sources import files
from creditloom.sources.bucketed import is_bucketed, read_bucketed, save_bucketed
from creditloom.sources.exports import (
    reconcile_line_counts,
    read_lines,
    restore_exports,
)
from creditloom.sources.replay import DEFAULT_BATCHES, files_per_batch, replay_as_stream
from creditloom.sources.tables import read_table, save_table_once
from creditloom.streaming import jobs
from creditloom.workspace import run_concurrently, output_folder


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    exports: str | None = None,
) -> DataFrame:
    """Ingest exports as they arrive, and return each file's accepted and rejected row counts and total amount.

    Watches the ``exports`` folder if given; otherwise restores the exports archived in the data folder.
    """
    folder = output_folder(spark, "stream_csv_ingest", output_dir)
    landing_dir = exports or f"{folder}/landing"
    if exports is None and not files.is_complete(spark, landing_dir):
        restore_exports(read_table(spark, data_dir, "export_lines"), landing_dir)
    batch_size = files_per_batch(read_lines(spark, landing_dir).inputFiles(), batches)
    reconciliation = reconcile_line_counts(
        jobs.validated_exports(spark, landing_dir, folder, batch_size).catch_up()
    )
    return reconciliation.filter("accepted_rows + rejected_rows > 0").drop(
        "header_lines", "empty_lines"
    )


def stream_customer_aggregates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each customer's running total, mean, count and standard deviation over the payment feed."""
    folder = output_folder(spark, "stream_customer_aggregates", output_dir)
    feed = replay_as_stream(spark, data_dir, "payment_feed", folder, batches)
    return jobs.live_customer_aggregates(feed, folder).catch_up()


def stream_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update each customer's historical recency, frequency and monetary value from the payment feed.

    The history is aggregated once and stored alongside the stream, so a restart cannot double-count it.
    """
    folder = output_folder(spark, "stream_rfm", output_dir)
    feed = replay_as_stream(spark, data_dir, "payment_feed", folder, batches)
    steps = (
        lambda: save_table_once(
            customer_activity(read_table(spark, data_dir, "payments")),
            f"{folder}/history",
        ),
        jobs.live_customer_activity(feed, folder).catch_up,
    )
    return add_recency_column(combine_activity(*run_concurrently(spark, steps))).drop(
        "snapshot"
    )


def stream_daily_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Profile the payment feed by day: missing values, late arrivals and outlier amounts.

    Outlier bounds are computed from historical payments on the first run and saved to ``fences.json``, so all counts
    use the same bounds.
    """
    folder = output_folder(spark, "stream_daily_profile", output_dir)

    def compute_outlier_bounds() -> tuple[float | None, float | None]:
        quartiles = Distribution.of(
            read_table(spark, data_dir, "payments"), [AMOUNT]
        ).quantiles(**QUARTILES)
        return tuple(
            with_fences(quartiles).select("lower_bound", "upper_bound").first()
        )

    steps = (
        lambda: replay_as_stream(spark, data_dir, "payment_feed", folder, batches),
        lambda: files.read_or_create_json(
            spark, f"{folder}/fences.json", compute_outlier_bounds
        ),
    )
    return jobs.daily_profile(*run_concurrently(spark, steps), folder).catch_up()


def stream_score_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    registry: str | None = None,
    model_name: str = BEST_MODEL,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Score each incoming payment using its timestamp and its customer's historical aggregates."""
    folder = output_folder(spark, "stream_score_payments", output_dir)

    def get_or_create_customer_aggregates() -> DataFrame:
        path = f"{folder}/customers"
        if not is_bucketed(spark, path):
            save_bucketed(
                aggregate_customers(read_table(spark, data_dir, "payments")),
                path,
                CUSTOMER_ID,
            )
        return read_bucketed(spark, path)

    steps = (
        lambda: replay_as_stream(spark, data_dir, "payment_feed", folder, batches),
        get_or_create_customer_aggregates,
        lambda: ModelRegistry(spark, registry or data_dir).load(model_name, stage),
    )
    return jobs.scored_payments(*run_concurrently(spark, steps), folder).catch_up()


def score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    registry: str | None = None,
    model_name: str = BEST_MODEL,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Score each valid request as it arrives. Invalid requests are quarantined and never fail the stream."""
    folder = output_folder(spark, "score_requests_stream", output_dir)
    model = ModelRegistry(spark, registry or data_dir).load(model_name, stage)
    requests = replay_as_stream(spark, data_dir, "score_requests", folder, batches)
    scores = (
        jobs.scored_requests(requests, model, folder)
        .catch_up()
        .filter("status = 'accepted'")
    )
    return scores.select(
        "request_id",
        "received_at",
        CUSTOMER_ID,
        "version_id",
        "risk_probability",
        "risk_label",
    )


def stream_hourly_scoring_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    registry: str | None = None,
    model_name: str = BEST_MODEL,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Report hourly counts of total, rejected and high-risk requests, with the mean risk probability."""
    folder = output_folder(spark, "stream_hourly_scoring_report", output_dir)
    model = ModelRegistry(spark, registry or data_dir).load(model_name, stage)
    requests = replay_as_stream(spark, data_dir, "score_requests", folder, batches)
    return jobs.hourly_scoring_report(requests, model, folder).catch_up()

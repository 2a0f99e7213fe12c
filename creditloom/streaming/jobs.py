"""Streaming jobs for ingestion, customer statistics, monitoring and scoring, built from the batch operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from creditloom.columns import AMOUNT, CUSTOMER_ID, DELIVERY_ID, START_TIME
from creditloom.functions.numbers import as_double, sql_double
from creditloom.functions.times import to_instant, utc_date, utc_hour_start
from creditloom.models.risk_model import RiskModel
from creditloom.models.scoring import add_scores, score_requests
from creditloom.operators.features import add_calendar_features, aggregate_customers
from creditloom.operators.joins import bucketed_lookup_join
from creditloom.operators.rfm import customer_activity
from creditloom.sources.exports import check_lines, add_file_metadata
from creditloom.sources.files import require_path
from creditloom.streaming.sinks import AppendSink, ForeachBatchSink, UpsertSink


def validated_exports(
    spark: SparkSession, landing: str, folder: str, files_per_batch: int = 10_000
) -> ForeachBatchSink:
    """Build a sink that validates CSV exports arriving in ``landing``, partitioned by status as in the batch job."""
    reader = spark.readStream.schema("value string").option(
        "maxFilesPerTrigger", files_per_batch
    )
    lines = add_file_metadata(
        reader.text(
            require_path(spark, landing), lineSep="\n", recursiveFileLookup=True
        )
    )
    return ForeachBatchSink(lines, folder, check_lines, partition_by=["status"])


def live_customer_aggregates(deliveries: DataFrame, folder: str) -> UpsertSink:
    """Build a sink that maintains the four aggregate customer features over all deliveries so far."""
    return UpsertSink(aggregate_customers(deliveries), folder, key=CUSTOMER_ID)


def live_customer_activity(deliveries: DataFrame, folder: str) -> UpsertSink:
    """Build a sink that maintains each customer's latest payment time and running frequency and monetary value.

    Recency must be computed at read time, because any new payment changes it for every customer.
    """
    return UpsertSink(customer_activity(deliveries), folder, key=CUSTOMER_ID)


def daily_profile(
    deliveries: DataFrame,
    outlier_bounds: tuple[float | None, float | None],
    folder: str,
) -> UpsertSink:
    """Build a sink that profiles row counts, missing values, late rows and outliers per UTC payment date.

    Outliers are amounts outside the (lower, upper) ``outlier_bounds``. A delivery without a parseable payment time is
    counted on the date it was received.
    """
    dated_df = deliveries.select(
        utc_date(to_instant(deliveries, START_TIME)).alias("paid_on"),
        utc_date(col("received_at")).alias("received_on"),
        as_double(AMOUNT).alias("amount"),
    )
    lower, upper = map(sql_double, outlier_bounds)
    daily_stats = dated_df.groupBy(
        expr("coalesce(paid_on, received_on) AS payment_date")
    ).agg(
        expr("count(*) AS row_count"),
        expr("count_if(paid_on IS NULL) AS unreadable_times"),
        expr("count_if(received_on > paid_on) AS late_rows"),
        expr("count_if(amount IS NULL) AS missing_amounts"),
        expr("avg(amount) AS mean_amount"),
        expr("stddev_samp(amount) * int(min(amount) < max(amount)) AS std_amount"),
        expr(f"count_if(amount < {lower} OR amount > {upper}) AS outlier_count"),
    )
    return UpsertSink(daily_stats, folder, key="payment_date")


def scored_requests(requests: DataFrame, model: RiskModel, folder: str) -> AppendSink:
    """A score for every valid request under ``status=accepted``; the others go to ``status=rejected``."""
    return AppendSink(score_requests(requests, model), folder, partition_by=["status"])


def hourly_scoring_report(
    requests: DataFrame, model: RiskModel, folder: str
) -> UpsertSink:
    """Build a sink that maintains request, rejection and high-risk counts and mean probability per UTC arrival hour."""
    hour = utc_hour_start(col("received_at")).alias("hour_start")
    hourly_stats = (
        score_requests(requests, model)
        .groupBy(hour)
        .agg(
            expr("count(*) AS requests"),
            expr("count_if(status = 'rejected') AS rejected"),
            expr("count_if(risk_label = 1) AS high_risk"),
            expr("avg(risk_probability) AS mean_probability"),
        )
    )
    return UpsertSink(hourly_stats, folder, key="hour_start")


def scored_payments(
    deliveries: DataFrame, customers: DataFrame, model: RiskModel, folder: str
) -> AppendSink:
    """Build a sink that scores each delivery using its calendar features and customer aggregates bucketed by ID."""
    features = bucketed_lookup_join(
        add_calendar_features(deliveries), customers, CUSTOMER_ID, "transaction_count"
    )
    scores = add_scores(features, model).selectExpr(
        DELIVERY_ID,
        CUSTOMER_ID,
        "transaction_count IS NOT NULL AS is_known",
        "risk_probability",
        "risk_label",
    )
    return AppendSink(scores, folder)

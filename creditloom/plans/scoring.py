"""Batch jobs that score requests and customers with registered models.

Models are loaded from the ``model_versions`` table in the data folder, or in the ``registry`` folder if given (for
example, the output of a training job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from creditloom.columns import CUSTOMER_ID, START_TIME
from creditloom.functions.times import to_instant
from creditloom.models.registry import BEST_MODEL, PRODUCTION, STAGING, ModelRegistry
from creditloom.models.risk_model import LOGISTIC_REGRESSION
from creditloom.models.scoring import (
    add_scores,
    explain_high_risk,
    score_requests,
    with_null_amounts,
)
from creditloom.operators.features import add_calendar_features, aggregate_customers
from creditloom.sources.requests import check_requests
from creditloom.sources.tables import read_table, save_table
from creditloom.workspace import output_folder


def score_requests_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry: str | None = None,
    model_name: str = BEST_MODEL,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Return a risk probability and label for every valid logged request.

    Writes scores to ``scores/status=accepted`` and quarantined requests to ``scores/status=rejected``.
    """
    model = ModelRegistry(spark, registry or data_dir).load(model_name, stage)
    scored = score_requests(read_table(spark, data_dir, "score_requests"), model)
    saved = save_table(
        scored,
        f"{output_folder(spark, 'score_requests', output_dir)}/scores",
        partition_by=["status"],
    )
    return saved.filter("status = 'accepted'").select(
        "request_id", CUSTOMER_ID, "risk_probability", "risk_label"
    )


def score_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry: str | None = None,
    model_name: str = BEST_MODEL,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Score every customer using their aggregates and latest payment time. Writes the result to ``scores``."""
    model = ModelRegistry(spark, registry or data_dir).load(model_name, stage)
    payments = read_table(spark, data_dir, "payments")
    customers = aggregate_customers(
        payments, F.max(to_instant(payments, START_TIME)).alias("last_time")
    )
    scores = add_scores(
        with_null_amounts(add_calendar_features(customers, "last_time")), model
    ).select(
        CUSTOMER_ID,
        lit(model.version_id).cast("bigint").alias("version_id"),
        "risk_probability",
        "risk_label",
    )
    return save_table(
        scores, f"{output_folder(spark, 'score_customers', output_dir)}/scores"
    )


def staging_versus_production(
    spark: SparkSession,
    data_dir: str,
    registry: str | None = None,
    model_name: str = BEST_MODEL,
) -> DataFrame:
    """Score every valid request with the production and staging models to show what a promotion would change."""
    model_registry = ModelRegistry(spark, registry or data_dir)
    scored = _read_valid_requests(spark, data_dir)
    for stage in (PRODUCTION, STAGING):
        scored = add_scores(
            scored, model_registry.load(model_name, stage), prefix=stage.lower()
        )
    return scored.selectExpr(
        "request_id",
        "production_probability",
        "staging_probability",
        "production_label",
        "staging_label",
        "production_label != staging_label AS labels_differ",
    )


def explain_logistic_scores(
    spark: SparkSession,
    data_dir: str,
    registry: str | None = None,
    model_name: str = BEST_MODEL,
    reasons: int = 3,
) -> DataFrame:
    """Return the top contributing features for each request the production logistic regression labels high risk."""
    model = ModelRegistry(spark, registry or data_dir).load(
        model_name, PRODUCTION, LOGISTIC_REGRESSION
    )
    explained = explain_high_risk(_read_valid_requests(spark, data_dir), model, reasons)
    return explained.select(
        "request_id",
        "place",
        "feature",
        "contribution",
        "was_filled",
        "risk_probability",
    )


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_null_amounts(
        check_requests(read_table(spark, data_dir, "score_requests")).filter("is_valid")
    )

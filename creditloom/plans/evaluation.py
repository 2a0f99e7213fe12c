"""Jobs that evaluate past runs against their outcomes, and registered models against the reviewed labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from creditloom.functions.times import utc_month_start
from creditloom.models.registry import ModelRegistry
from creditloom.models.scoring import score_with_each, repartition_for_scoring
from creditloom.operators.features import labelled_rows
from creditloom.operators.metrics import (
    METRICS,
    THRESHOLD_METRICS,
    ScoreRanking,
    confusion_metrics,
    estimate_roc_auc,
)
from creditloom.plans.inputs import feature_rows
from creditloom.sources.tables import local_table, read_table, to_ddl
from creditloom.workspace import checkpoint_with_metrics, min_shuffle_partitions


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix counts, accuracy, precision, recall and F1 for each past run."""
    return confusion_metrics(
        read_table(spark, data_dir, "past_scores"), "score", "outcome", by=["run_name"]
    )


def roc_auc_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC AUC for each past run and flag the best run, breaking ties by earliest ``score_id``."""
    scores = read_table(spark, data_dir, "past_scores")
    runs = ScoreRanking(
        scores, "score", "outcome", by=["run_name"], first_of="score_id"
    ).metrics()
    best_run_expr = expr(
        "min(nvl2(roc_auc, struct(-roc_auc, score_id, run_name), NULL)).run_name"
    )
    runs, observed_metrics = checkpoint_with_metrics(runs, leader=best_run_expr)
    is_best = col("run_name").eqNullSafe(observed_metrics["leader"])
    return runs.select(
        "run_name", "positives", "negatives", "roc_auc", is_best.alias("is_best")
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past run's ROC curve as thresholds with their true and false positive rates."""
    return ScoreRanking(
        read_table(spark, data_dir, "past_scores"), "score", "outcome", by=["run_name"]
    ).roc_curve()


def monthly_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five evaluation metrics per past run and UTC month, to monitor model degradation."""
    scores = read_table(spark, data_dir, "past_scores").withColumn(
        "month_start", utc_month_start(col("scored_at"))
    )
    group_cols = ["run_name", "month_start"]
    return (
        ScoreRanking(scores, "score", "outcome", group_cols)
        .metrics()
        .select(*group_cols, "row_count", *METRICS)
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each past run's ROC AUC to within 0.002, without sorting the scores."""
    return estimate_roc_auc(
        read_table(spark, data_dir, "past_scores"), "score", "outcome", by=["run_name"]
    )


def backtest_registered_models(
    spark: SparkSession, data_dir: str, registry: str | None = None
) -> DataFrame:
    """Return the five evaluation metrics for every registered model version on the labelled payments.

    All models in a registry page are applied in a single pass over the payments. Each payment produces one score per
    model, so the partition count is based on the number of scores rather than the input file size.
    """
    labelled = labelled_rows(feature_rows(spark, data_dir, with_labels=True))
    default_metrics = (0, *[0.0] * len(THRESHOLD_METRICS), None)
    rows = []
    for models in ModelRegistry(spark, registry or data_dir).load_in_pages():
        repartitioned, num_partitions = repartition_for_scoring(labelled, models)
        scored = score_with_each(
            repartitioned, {model.version_id: model for model in models}
        )
        with min_shuffle_partitions(spark, num_partitions):
            metrics_df = ScoreRanking(scored, "score", "label", by=["model"]).metrics()
        metrics = {
            version: values
            for version, *values in metrics_df.select(
                "model", "row_count", *METRICS
            ).collect()
        }
        rows += [
            (
                model.version_id,
                model.family,
                *metrics.get(model.version_id, default_metrics),
            )
            for model in models
        ]
    dtypes = {
        "version_id": "bigint",
        "family": "string",
        "row_count": "bigint",
        **dict.fromkeys(METRICS, "double"),
    }
    return local_table(spark, rows, to_ddl(dtypes))

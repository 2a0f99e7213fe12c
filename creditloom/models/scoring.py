"""Score DataFrames with risk models. Rows are scored independently, so batch and streaming jobs share the same code."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from creditloom.columns import AMOUNT_COLUMNS, LABEL, column, require_columns
from creditloom.functions.numbers import number_sql
from creditloom.models.risk_model import RiskModel
from creditloom.operators.metrics import DECISION_THRESHOLD, ROWS_PER_SCORE_RANGE
from creditloom.sources.requests import check_requests, with_status
from creditloom.workspace import checkpoint_with_count, compute_task_count


def add_scores(df: DataFrame, model: RiskModel, prefix: str = "risk") -> DataFrame:
    """Add ``<prefix>_probability`` and ``<prefix>_label``, which is 1 strictly above the decision threshold."""
    require_columns(df, model.features)
    label = expr(f"int({prefix}_probability > {DECISION_THRESHOLD}D)")
    return df.withColumn(f"{prefix}_probability", model.probability()).withColumn(
        f"{prefix}_label", label
    )


def with_null_amounts(df: DataFrame) -> DataFrame:
    """Set the payment amount columns to null, for rows that describe a customer or request rather than a payment.

    A model trained with those columns can then score the rows using its imputed values.
    """
    return df.withColumns(dict.fromkeys(AMOUNT_COLUMNS, lit(None).cast("double")))


def score_requests(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Validate and score requests in one pass. Invalid ones get null scores but keep their body and failed fields."""
    return add_scores(
        with_null_amounts(with_status(check_requests(requests))), model
    ).select(
        *(name for name in requests.columns if name != "body"),
        "customer_id",
        lit(model.version_id).cast("bigint").alias("version_id"),
        *(
            expr(f"IF(is_valid, {name}, NULL) AS {name}")
            for name in ("risk_probability", "risk_label")
        ),
        "body",
        "failed_fields",
        "status",
    )


def score_with_each(
    df: DataFrame, models: Mapping[int, RiskModel], label: str = LABEL
) -> DataFrame:
    """Return one (model, score, label) row per input row and model id, in a single pass over ``df``."""
    scores = (
        model.probability().alias(str(model_id)) for model_id, model in models.items()
    )
    scored = df.select(*scores, column(label).alias("label")).unpivot(
        "label", None, "model", "score"
    )
    return scored.selectExpr("bigint(model) AS model", "score", "label")


def repartition_for_scoring(
    df: DataFrame, models: Sequence[RiskModel], label: str = LABEL
) -> tuple[DataFrame, int]:
    """Return the label and feature columns, repartitioned to limit the scores per task, along with the task count."""
    required_columns = {
        label.lower(),
        *(feature.lower() for model in models for feature in model.features),
    }
    input_columns = [
        column(name) for name in df.columns if name.lower() in required_columns
    ]
    scoring_df, row_count = checkpoint_with_count(df.select(*input_columns))
    task_count = compute_task_count(
        df.sparkSession, row_count * len(models), ROWS_PER_SCORE_RANGE
    )
    if task_count > 1:
        # Identical rows have tied scores, so co-locate them. Salting with the partition id spreads out hot keys.
        scoring_df = scoring_df.repartition(
            task_count, *input_columns, spark_partition_id()
        )
    return scoring_df, task_count


def explain_high_risk(df: DataFrame, model: RiskModel, top_n: int = 3) -> DataFrame:
    """Return the top features by margin contribution for each row that a logistic regression labels high risk.

    Adds the 1-based rank ``place``, ``feature``, its signed ``contribution``, and the imputation flag ``was_filled``.
    """
    terms = (
        struct(
            expr(f"-({contribution}) AS falling"),
            lit(feature).alias("feature"),
            expr(f"{number_sql(feature)} IS NULL AS was_filled"),
        )
        for feature, contribution in model.contributions_sql().items()
    )
    top_terms = F.slice(sort_array(array(*terms)), 1, top_n)
    return (
        add_scores(df, model)
        .filter("risk_label = 1")
        .select("*", posexplode(top_terms).alias("_index", "_term"))
        .selectExpr(
            "* EXCEPT (_index, _term)",
            "_index + 1 AS place",
            "_term.feature",
            "-_term.falling AS contribution",
            "_term.was_filled",
        )
    )

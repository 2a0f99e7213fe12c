"""Binary classification metrics, computed for any number of models or periods in one pass.

A row is valid if its score is present and its label is 0 or 1. The prediction is 1 if the score is above the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from creditloom.columns import column, quoted, require_columns
from creditloom.functions.kernels import pack_scores, compute_range_metrics
from creditloom.functions.numbers import is_present, number_sql
from creditloom.operators.ordering import OrderedRows
from creditloom.operators.sketches import group_for_partial_merge
from creditloom.sources.tables import collect_at_most

DECISION_THRESHOLD = 0.5

THRESHOLD_METRICS = ("accuracy", "precision", "recall", "f1")
METRICS = (*THRESHOLD_METRICS, "roc_auc")

# ROC AUC: the fraction of (positive, negative) pairs ranked correctly, with ties counting as one half.
_ROC_AREA = "try_divide(sum(positives * (negatives_before + negatives / 2)), double(sum(positives)) * sum(negatives))"

# Each sketch approximates its scores with this many quantiles at this accuracy, keeping the AUC error below 0.0012.
_SKETCH_QUANTILES = 1_000
_SKETCH_ACCURACY = 10_000

ROWS_PER_SCORE_RANGE = 1_000_000
_SAMPLED_PER_RANGE = 200
_PACK_SCHEMA = "model bigint, range bigint, label bigint, scores binary, counts binary"
_RANGE_SCHEMA = "model bigint, range bigint, tp bigint, fp bigint, tn bigint, fn bigint, pairs double"


def binary_class_sizes(df: DataFrame, label: str) -> dict[Any, int]:
    """Return the row count per class, sorted by label. Raises ValueError unless there are exactly two classes."""
    require_columns(df, [label])
    error_message = (
        f"The target {label} must be binary: exactly two labels have to occur."
    )
    counts_df = (
        df.filter(is_present(label, dict(df.dtypes)[label]))
        .groupBy(column(label))
        .count()
    )
    sizes = dict(sorted(collect_at_most(counts_df, 2, error_message)))
    if len(sizes) != 2:
        raise ValueError(error_message)
    return sizes


def confusion_metrics(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, and precision, recall and F1 of class 1. A zero denominator gives 0."""
    return _with_threshold_metrics(
        _select_valid_scores(df, score, label, by)
        .groupBy(*by)
        .agg(*_confusion_counts())
    )


class ScoreRanking:
    """The sorted distinct scores of each ``by`` group, with their class counts. The input is scanned only once.

    If ``first_of`` names a column, :meth:`metrics` also returns its minimum over the valid rows.
    """

    def __init__(
        self,
        df: DataFrame,
        score: str,
        label: str,
        by: Sequence[str] = (),
        first_of: str | None = None,
    ):
        extra_cols = [first_of] if first_of else []
        self._by = list(by)
        self._firsts = [F.min(name).alias(name) for name in extra_cols]
        counts_df = _count_classes(
            _select_valid_scores(df, score, label, [*by, *extra_cols]),
            by,
            *self._firsts,
        )
        negated_df = counts_df.withColumn("falling", -F.col("score")).drop("score")
        self._ordered = OrderedRows(negated_df, by, ["falling"], ROWS_PER_SCORE_RANGE)

    def metrics(self) -> DataFrame:
        """Return :func:`confusion_metrics`, the class sizes and the exact ``roc_auc`` (null if a class is absent)."""
        ranked_df = self._ordered.with_running_totals("negatives").withColumn(
            "score", -F.col("falling")
        )
        asc_df = ranked_df.withColumn(
            "negatives_before", expr("negatives_total - negatives_before - negatives")
        )
        totals_df = asc_df.groupBy(*self._by).agg(
            *_confusion_counts(), expr(f"{_ROC_AREA} AS roc_auc"), *self._firsts
        )
        size_exprs = (
            "tp + fn AS positives",
            "fp + tn AS negatives",
            "tp + fp + tn + fn AS row_count",
        )
        return _with_threshold_metrics(totals_df).selectExpr("*", *size_exprs)

    def roc_curve(self) -> DataFrame:
        """Return the ROC curve, indexed by ``point_no`` in descending threshold order starting at infinity.

        A point is dropped if its incoming and outgoing steps are equal, which does not change the AUC.
        """
        df = self._ordered.with_neighbours("positives", "negatives")
        df = df.withColumn(
            "kept",
            expr(
                "int(previous IS NULL OR NOT (next <=> struct(positives, negatives)))"
            ),
        )
        points_df = self._ordered.with_running_totals(
            "positives", "negatives", "kept", extending=df
        ).filter("kept = 1")
        return (
            points_df.withColumn(
                "point_no",
                expr(
                    "explode(IF(kept_before = 0, array(0, 1), array(kept_before + 1)))"
                ),
            )
            .selectExpr(
                "*",
                "IF(point_no = 0, 0, positives_before + positives) AS tp",
                "IF(point_no = 0, 0, negatives_before + negatives) AS fp",
            )
            .selectExpr(
                *self._by,
                "point_no",
                "IF(point_no = 0, double('inf'), -falling) AS threshold",
                "tp",
                "fp",
                "try_divide(tp, positives_total) AS tpr",
                "try_divide(fp, negatives_total) AS fpr",
            )
        )


def compute_exact_metrics(
    df: DataFrame, scores: Sequence[Column], label: str, rows: int
) -> list[dict[str, float | None]]:
    """Compute the exact ``METRICS`` for each score column of a large table with about ``rows`` rows.

    :class:`ScoreRanking` materialises every distinct score several times. Here scores are packed and shuffled once,
    by score range. Range boundaries come from a sample, which affects partition balance but not the results.
    """
    require_columns(df, [label])
    score_names = [f"score{i}" for i in range(len(scores))]
    num_ranges = math.ceil(rows / ROWS_PER_SCORE_RANGE)
    cols = [
        col.cast("double").alias(name)
        for col, name in zip([column(label), *scores], ["label", *score_names])
    ]
    bounds = [[]] * len(scores)
    if num_ranges > 1:
        sample_df = df.sample(
            min(1.0, _SAMPLED_PER_RANGE * num_ranges / rows), seed=0
        ).select(*cols)
        bounds = sample_df.approxQuantile(
            score_names,
            [i / num_ranges for i in range(1, num_ranges)],
            0.1 / num_ranges,
        )
    packed_df = df.select(*cols).mapInArrow(
        partial(pack_scores, bounds=bounds), _PACK_SCHEMA
    )
    by_range = packed_df.repartition(max(1, num_ranges), "model", "range").groupBy(
        "model", "range"
    )
    range_stats_df = by_range.applyInArrow(
        lambda table: compute_range_metrics(table, DECISION_THRESHOLD), _RANGE_SCHEMA
    )
    preceding_window = (
        Window.partitionBy("model")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_stats_df = range_stats_df.withColumn(
        "below", coalesce(F.sum(expr("fp + tn")).over(preceding_window), lit(0))
    )
    totals_df = range_stats_df.groupBy("model").agg(
        *(F.sum(name).alias(name) for name in ("tp", "fp", "tn", "fn")),
        expr(
            "try_divide(sum(pairs + double(tp + fn) * below), double(sum(tp + fn)) * sum(fp + tn)) AS roc_auc"
        ),
    )
    metrics_by_model = {
        row.model: row for row in _with_threshold_metrics(totals_df).collect()
    }
    defaults = dict.fromkeys(THRESHOLD_METRICS, 0.0) | {"roc_auc": None}
    return [
        {name: metrics_by_model.get(model, defaults)[name] for name in METRICS}
        for model in range(len(scores))
    ]


def estimate_roc_auc(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact class sizes and an ``auc_estimate`` from a bounded number of quantile sketches instead of a sort.

    Quantiles adapt to the score distribution, so the error bound holds for concentrated scores, unlike with fixed bins.
    """
    midpoints = ", ".join(
        f"{(i + 0.5) / _SKETCH_QUANTILES}D" for i in range(_SKETCH_QUANTILES)
    )
    sketches_df = group_for_partial_merge(
        _select_valid_scores(df, score, label, by), *by, "positives", "negatives"
    ).agg(
        expr("count(*) AS size"),
        expr(
            f"percentile_approx(score, array({midpoints}), {_SKETCH_ACCURACY}) AS quantiles"
        ),
    )
    quantiles_df = sketches_df.selectExpr(
        *by,
        "explode(quantiles) AS score",
        "positives * size AS positives",
        "negatives * size AS negatives",
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _count_classes(quantiles_df, by)
        .withColumn(
            "negatives_before",
            coalesce(F.sum("negatives").over(preceding_window), lit(0)),
        )
        .groupBy(*by)
        .agg(
            expr(f"sum(positives) DIV {_SKETCH_QUANTILES} AS positives"),
            expr(f"sum(negatives) DIV {_SKETCH_QUANTILES} AS negatives"),
            expr(f"{_ROC_AREA} AS auc_estimate"),
        )
    )


def _select_valid_scores(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    require_columns(df, [score, label, *by])
    return df.selectExpr(
        *by,
        f"{number_sql(score)} AS score",
        f"bigint({quoted(label)} = 1) AS positives",
        f"bigint({quoted(label)} = 0) AS negatives",
    ).filter("score IS NOT NULL AND positives + negatives = 1")


def _count_classes(df: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    return df.groupBy(*by, "score").agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives")), *extra_aggs
    )


def _confusion_counts() -> list[Column]:
    cells = {
        "tp": ("positives", ">"),
        "fp": ("negatives", ">"),
        "tn": ("negatives", "<="),
        "fn": ("positives", "<="),
    }
    return [
        expr(
            f"coalesce(sum(IF(score {operator} {DECISION_THRESHOLD}D, {count_col}, 0)), 0) AS {name}"
        )
        for name, (count_col, operator) in cells.items()
    ]


def _with_threshold_metrics(counts_df: DataFrame) -> DataFrame:
    ratios = {
        "accuracy": ("tp + tn", "tp + fp + tn + fn"),
        "precision": ("tp", "tp + fp"),
        "recall": ("tp", "tp + fn"),
        "f1": ("2 * tp", "2 * tp + fp + fn"),
    }
    return counts_df.selectExpr(
        "*",
        *(
            f"coalesce(try_divide({numer}, {denom}), 0) AS {name}"
            for name, (numer, denom) in ratios.items()
        ),
    )

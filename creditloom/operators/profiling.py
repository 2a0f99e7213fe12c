"""Data profiling: a column overview, a row preview and a combined report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, lit, struct, when

from creditloom.columns import column
from creditloom.functions.numbers import is_present
from creditloom.operators.categories import category_diversity
from creditloom.operators.correlation import correlation_matrix
from creditloom.operators.distribution import Distribution

_MISSING_VALUE_METRICS = ("row_count", "missing_count", "missing_pct")
_NUMERIC_METRICS = (
    *("mean", "std", "min", "q1", "median", "q3", "max", "skew", "kurtosis"),
    *("lower_bound", "upper_bound", "outlier_count", "outlier_pct"),
)
_CATEGORY_METRICS = ("num_categories", "top_category_pct", "entropy")


def overview(df: DataFrame) -> DataFrame:
    """Report each column's position, type and null or NaN count in one pass. ``missing_pct`` is a fraction."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count_if(is_present(name, data_type)).alias("present_count"),
        )
        for name, data_type in df.dtypes
    ]
    return (
        df.agg(count("*").alias("row_count"), array(*column_stats).alias("columns"))
        .selectExpr("row_count", "posexplode(columns) AS (index, found)")
        .selectExpr(
            "found.column_name",
            "index + 1 AS position",
            "found.data_type",
            "row_count",
            "found.present_count",
            "row_count - found.present_count AS missing_count",
            "try_divide(row_count - found.present_count, row_count) AS missing_pct",
        )
    )


def preview(df: DataFrame, order_by: str, num_rows: int = 5) -> DataFrame:
    """Return the first rows by ``order_by``, with NaN replaced by null. Each task emits only its local top N rows."""
    output_cols = (
        when(is_present(name, data_type), column(name)).alias(name)
        for name, data_type in df.dtypes
    )
    return df.orderBy(column(order_by)).limit(num_rows).select(*output_cols)


def profile(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Build a long-format report of (column_name, metric, metric_value). Undefined metrics are null.

    It covers missing values for all columns, moments, quartiles and outliers for numeric columns, and diversity for
    categorical columns. ``pearson`` is a numeric column's strongest correlation with any other numeric column.
    """
    distribution = Distribution.of(df, numeric_cols)
    stats_df = distribution.outliers(distribution.summary()).withColumnsRenamed(
        {"min_value": "min", "max_value": "max"}
    )
    strongest_corr_df = (
        correlation_matrix(df, numeric_cols)
        .filter("column_a != column_b")
        .groupBy(col("column_a").alias("column_name"))
        .agg(expr("max_by(correlation, abs(correlation)) AS pearson"))
    )
    return (
        _unpivot_metrics(overview(df), _MISSING_VALUE_METRICS)
        .union(_unpivot_metrics(stats_df, _NUMERIC_METRICS))
        .union(_unpivot_metrics(strongest_corr_df, ["pearson"]))
        .union(
            _unpivot_metrics(
                category_diversity(df, categorical_cols), _CATEGORY_METRICS
            )
        )
    )


def _unpivot_metrics(report_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    cast_df = report_df.selectExpr(
        "column_name", *(f"double({name}) AS {name}" for name in metrics)
    )
    return cast_df.unpivot("column_name", list(metrics), "metric", "metric_value")

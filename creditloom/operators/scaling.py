"""Missing value imputation and standardisation. Statistics are fitted on one DataFrame and can be applied to others.

MLlib's ``Imputer`` uses an approximate median and its ``StandardScaler`` uses the sample standard deviation. This
module uses the exact, interpolated median and the population standard deviation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from creditloom.columns import column, is_numeric, require_columns
from creditloom.functions.numbers import as_double, number_sql, sql_double
from creditloom.operators.categories import count_categories, natural_order
from creditloom.operators.distribution import Distribution


class ScalingParams(NamedTuple):
    """Parameters for scaling a feature x to (x - mean) / scale, imputing missing values with ``fill``."""

    feature: str
    fill: float | None
    mean: float | None
    scale: float | None

    def sql(self) -> str:
        """Return a SQL expression for the standardised feature."""
        imputed = f"coalesce({number_sql(self.feature)}, {sql_double(self.fill)})"
        return f"(({imputed} - {sql_double(self.mean)}) / {sql_double(self.scale)})"


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each numeric column, or None if all its values are missing."""
    medians = {
        row.column_name: row.median
        for row in Distribution.of(df, columns).quantiles(median=0.5).collect()
    }
    return {name: medians[name] for name in columns}


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each column's mode as a string, or None if all values are missing. Ties resolve to the smallest value."""
    mode_expr = F.min(
        struct(-col("row_count"), natural_order(df, columns), "category")
    )["category"]
    modes = dict(
        count_categories(df, columns)
        .dropna()
        .groupBy("column_name")
        .agg(mode_expr)
        .collect()
    )
    return {name: modes.get(name) for name in columns}


def fill_missing(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace null and NaN with each column's fill value. Numeric columns are cast to double."""
    require_columns(df, fill_values)
    return df.withColumns(
        {
            name: (
                coalesce(as_double(name), lit(fill_value).cast("double"))
                if is_numeric(df, name)
                else coalesce(
                    column(name), lit(fill_value).cast(df.schema[name].dataType)
                )
            )
            for name, fill_value in fill_values.items()
        }
    )


def fit_scaling_params(df: DataFrame, columns: Sequence[str]) -> list[ScalingParams]:
    """Fit the mean and population standard deviation (1 if constant) of non-missing values, without imputation."""
    require_columns(df, columns)
    mean_and_scale = (
        "IF(min({x}) = max({x}), array(min({x}), 1), array(avg({x}), stddev_pop({x})))"
    )
    moments = df.selectExpr(
        *(mean_and_scale.format(x=number_sql(name)) for name in columns)
    ).first()
    return [
        ScalingParams(name, None, mean, scale or 1.0)
        for name, (mean, scale) in zip(columns, moments)
    ]


def fit_imputed_scaling_params(
    distribution: Distribution, columns: Sequence[str]
) -> list[ScalingParams]:
    """Fit parameters for median imputation followed by standardisation, without a separate imputation pass."""
    summaries = {row.column_name: row for row in distribution.summary().collect()}
    return [_compute_imputed_scaling(summaries[name]) for name in columns]


def standardise(df: DataFrame, scaling_params: Sequence[ScalingParams]) -> DataFrame:
    """Replace each feature in ``scaling_params`` with its standardised value."""
    require_columns(df, [params.feature for params in scaling_params])
    return df.withColumns(
        {params.feature: expr(params.sql()) for params in scaling_params}
    )


def _compute_imputed_scaling(summary: Row) -> ScalingParams:
    """Compute scaling parameters by pooling the moments of the observed and the median-imputed values."""
    if not summary.present_count:
        return ScalingParams(summary.column_name, None, None, None)
    missing_rate = (summary.row_count - summary.present_count) / summary.row_count
    offset = summary.median - summary.mean
    within_variance = (
        (summary.std or 0.0) ** 2 * (summary.present_count - 1) / summary.row_count
    )
    variance = within_variance + missing_rate * (1 - missing_rate) * offset**2
    return ScalingParams(
        summary.column_name,
        summary.median,
        summary.mean + missing_rate * offset,
        math.sqrt(variance) or 1.0,
    )

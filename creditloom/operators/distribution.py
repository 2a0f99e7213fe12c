"""Exact quantiles, moments and outlier fences for numeric columns.

Spark's exact ``percentile`` collects every distinct value of a column in one buffer. This module first aggregates
rows into value counts, which collapses duplicates before the shuffle, then ranks them with distributed running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    lit,
    sort_array,
)

from creditloom.columns import require_columns
from creditloom.functions.numbers import number_sql
from creditloom.operators.joins import lookup_join
from creditloom.operators.ordering import OrderedRows

# Interquartile range (IQR) multiplier for Tukey's outlier fences.
FENCE_FACTOR = 1.5

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **aggs: Column
) -> DataFrame:
    """Count numeric values in a single pass, returning one row per (``by``, column_name, value).

    Missing values are grouped under null. ``aggs`` are the aggregates to compute for each value; the default is
    ``weight`` (the row count) only.
    """
    require_columns(df, [*columns, *by])
    aggs = aggs or {"weight": F.count("*")}
    values = expr(
        f"posexplode(array({', '.join(map(number_sql, columns))})) AS (_column, _value)"
    )
    return (
        df.select("*", values)
        .groupBy(*by, "_column", "_value")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .select(
            *by,
            get(lit(list(columns)), "_column").alias("column_name"),
            expr("_value AS value"),
            *aggs,
        )
    )


def pad_missing_columns(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append a (column_name, null, 0) row per column to the value counts, so empty input still produces a report."""
    padding = counts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))), lit(None), lit(0)
    )
    return counts.union(padding)


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add the outlier fences ``lower_bound`` and ``upper_bound``, computed from ``q1`` and ``q3``."""
    iqr_margin = f"{FENCE_FACTOR}D * (q3 - q1)"
    return quartiles.selectExpr(
        "*", f"q1 - {iqr_margin} AS lower_bound", f"q3 + {iqr_margin} AS upper_bound"
    )


class Distribution:
    """Ranked value counts for numeric columns, optionally grouped. The input is scanned only once.

    Every report has one row per (``by``, column_name).
    """

    def __init__(
        self, counts: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ):
        self._by = list(by)
        self._groups = [*by, "column_name"]
        if not by:
            counts = pad_missing_columns(counts, columns)
        weighted = counts.selectExpr(
            "*", "IF(value IS NULL, 0, weight) AS present", "value * weight AS mass"
        )
        ordered = OrderedRows(weighted, self._groups, ["value"])
        self._counts = ordered.unordered
        self._ranked = ordered.with_running_totals("present", "mass")

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> Distribution:
        """Build the distribution of ``columns`` in ``df``, excluding rows with a null in any ``by`` column."""
        return cls(
            count_values(df.dropna(subset=list(by)) if by else df, columns, by),
            columns,
            by,
        )

    def quantiles(self, **probabilities: float) -> DataFrame:
        """Return ``present_count`` and the named quantiles, linearly interpolated at rank (n - 1) * p."""
        quantiles = (
            expr(f"{_quantile_sql(p)} AS {name}") for name, p in probabilities.items()
        )
        return self._ranked.groupBy(*self._groups).agg(
            expr("sum(present) AS present_count"), *quantiles
        )

    def cut_points(self, bins: int) -> dict[str, list[float]]:
        """Return each ungrouped column's distinct cut points for equal-frequency bins, without interpolation."""
        ranks = (f"(present_total - 1) * {i} DIV {bins}" for i in range(1, bins))
        values = (
            expr(f"max(IF(present_before <= {rank}, value, NULL))") for rank in ranks
        )
        cut_points = self._ranked.groupBy("column_name").agg(
            array_distinct(array_compact(array(*values)))
        )
        return dict(cut_points.collect())

    def part_ends(self, bins: int) -> dict[str, list[float]]:
        """Return the upper edges of equal-frequency bins for each non-empty ungrouped column, keeping duplicates."""
        repeats = f"(present_before + present) * {bins} DIV present_total - present_before * {bins} DIV present_total"
        edges = expr(
            f"explode(array_repeat(value, IF(present > 0, int({repeats}), 0))) AS value"
        )
        grouped = self._ranked.select("column_name", edges).groupBy("column_name")
        return dict(grouped.agg(sort_array(collect_list("value"))).collect())

    def few_values(self, limit: int) -> dict[str, list[float]]:
        """Return the sorted distinct float32 values of each ungrouped column with a cardinality of 1 to ``limit``."""
        values = self._counts.selectExpr(
            "column_name", "float(value) AS value"
        ).dropna()
        # The approximate count is only a prefilter that skips columns far above the limit.
        estimates = (
            values.groupBy("column_name").agg(approx_count_distinct("value")).collect()
        )
        candidates = values.filter(
            col("column_name").isin(
                [name for name, count in estimates if count <= 4 * limit]
            )
        )
        value_sets = (
            candidates.groupBy("column_name")
            .agg(sort_array(collect_set("value")))
            .collect()
        )
        return {
            name: distinct for name, distinct in value_sets if len(distinct) <= limit
        }

    def summary(self) -> DataFrame:
        """Return counts, mean, sample standard deviation, min, max, quartiles, skewness and excess kurtosis.

        Skewness needs at least three values and kurtosis four. Both are bias-corrected and are 0 for a constant column.
        """
        deviation = "(value - mass_total / nullif(present_total, 0))"
        stats = self._ranked.groupBy(*self._groups).agg(
            expr("sum(weight) AS row_count"),
            expr("sum(present) AS present_count"),
            expr("max(mass_total) AS total"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            *(
                expr(f"sum(present * power({deviation}, {order})) AS m{order}")
                for order in (2, 3, 4)
            ),
            *(expr(f"{_quantile_sql(p)} AS {name}") for name, p in QUARTILES.items()),
        )
        return stats.selectExpr(
            "*",
            "double(nullif(present_count, 0)) AS n",
            "min_value < max_value AND m2 > 0 AS varies",
        ).selectExpr(
            *self._groups,
            "row_count",
            "present_count",
            "IF(min_value = max_value, min_value, total / n) AS mean",
            "CASE WHEN n >= 2 THEN IF(varies, sqrt(m2 / (n - 1)), 0) END AS std",
            "min_value",
            *QUARTILES,
            "max_value",
            "CASE WHEN n >= 3 THEN IF(varies, m3 / m2 / sqrt(m2) * n * sqrt(n - 1) / (n - 2), 0) END AS skew",
            """CASE WHEN n >= 4 THEN IF(varies, ((n + 1) * (m4 / m2 / m2 * n - 3) + 6) * (n - 1) / (n - 2) / (n - 3), 0)
               END AS kurtosis""",
        )

    def outliers(self, stats: DataFrame | None = None) -> DataFrame:
        """Add outlier statistics to the quartiles, or to a :meth:`summary` passed as ``stats``.

        Adds the bounds, box-plot whiskers, flier counts on each side, ``outlier_count``, and ``outlier_pct`` as a
        fraction of ``row_count``, which includes rows with missing values.
        """
        stats = (
            self.quantiles(**QUARTILES) if stats is None else stats.drop("row_count")
        )
        fences = with_fences(stats)
        if self._by:
            joined = lookup_join(
                self._counts, fences, self._groups, row_count="present_count"
            )
        else:
            # Without grouping there is only one row of fences per column, so it is safe to broadcast.
            joined = self._counts.join(broadcast(fences), "column_name")
        return (
            joined.groupBy(*self._groups)
            .agg(
                expr("sum(weight) AS row_count"),
                *(
                    expr(f"max({name}) AS {name}")
                    for name in fences.columns
                    if name not in self._groups
                ),
                expr(
                    "min(least(q1, IF(value >= lower_bound, value, NULL))) AS whisker_low"
                ),
                expr(
                    "max(greatest(q3, IF(value <= upper_bound, value, NULL))) AS whisker_high"
                ),
                expr("sum(IF(value < lower_bound, weight, 0)) AS fliers_low"),
                expr("sum(IF(value > upper_bound, weight, 0)) AS fliers_high"),
            )
            .selectExpr(
                "*",
                "fliers_low + fliers_high AS outlier_count",
                "try_divide(fliers_low + fliers_high, row_count) AS outlier_pct",
            )
        )


def _quantile_sql(probability: float) -> str:
    """Build a SQL aggregate that computes a quantile from ranked value counts.

    The value at a given rank is the largest value whose starting rank does not exceed it.
    """
    rank = f"((present_total - 1) * {probability!r}D)"
    lower = f"max(IF(present_before <= floor({rank}), value, NULL))"
    upper = f"max(IF(present_before <= ceil({rank}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

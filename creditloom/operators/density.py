"""Histograms and Gaussian kernel density estimates for distribution plots.

Each column yields one series per transform. The first pass finds each series' range; the second computes plot data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, get, lit, posexplode

from creditloom.columns import require_columns
from creditloom.functions.numbers import as_double, signed_log, sql_double
from creditloom.sources.tables import local_table

TRANSFORMS = {"raw": lambda value: value, "signed_log": signed_log}

# Densities below this threshold are reported as 0.
SMALLEST_DENSITY = 1e-30

# Binning at this resolution changes a kernel's value by less than 0.2%, even seven bandwidths from its centre.
_CELLS_PER_BANDWIDTH = 64


@dataclass(frozen=True)
class _Series:
    column_name: str
    transform: str
    count: int
    low: float
    high: float
    std: float | None

    @property
    def value(self) -> Column:
        return TRANSFORMS[self.transform](as_double(self.column_name))

    @property
    def bandwidth(self) -> float:
        """The kernel bandwidth given by Scott's rule."""
        return self.std * self.count**-0.2

    @property
    def reach(self) -> float:
        """The kernel cutoff radius. Values beyond it together add less than ``SMALLEST_DENSITY``'s rounding error."""
        tolerance = SMALLEST_DENSITY * 1e-16
        return self.bandwidth * math.sqrt(
            2 * max(1.0, -math.log(tolerance) - math.log(self.bandwidth))
        )


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 50,
    transforms: Sequence[str] = tuple(TRANSFORMS),
) -> DataFrame:
    """Count rows in equal-width bins from each series' minimum to its maximum, including empty bins.

    The last bin includes its upper edge. A constant series uses a range of 1, and an empty series produces no rows.
    """
    series = [s for s in _compute_series_stats(df, columns, transforms) if s.count]
    margins = [0.5 if s.low == s.high else 0.0 for s in series]
    lower_bounds = [s.low - margin for s, margin in zip(series, margins)]
    spans = [
        s.high + margin - low for s, margin, low in zip(series, margins, lower_bounds)
    ]
    low = _series_constant_sql(lower_bounds)
    span = _series_constant_sql(spans)
    bin_index = f"int(least(floor(try_divide({bins} * (value - {low}), {span})), {bins - 1})) AS position"
    counts = _explode_series_values(df, series).selectExpr(
        "series", bin_index, "1L AS mass"
    )
    return _total_by_position(counts, series, bins).selectExpr(
        "column_name",
        "transform",
        "position AS bin_no",
        f"{low} + position * {span} / {bins} AS lower_edge",
        f"{low} + (position + 1) * {span} / {bins} AS upper_edge",
        "mass AS row_count",
    )


def kernel_densities(
    df: DataFrame,
    columns: Sequence[str],
    num_points: int = 200,
    transforms: Sequence[str] = tuple(TRANSFORMS),
    exact: bool = True,
) -> DataFrame:
    """Return the ``density`` at evenly spaced ``x`` from each series' minimum to its maximum, plus the ``bandwidth``.

    Each distinct value is weighted by its count and evaluated only at grid points within the cutoff radius. If
    ``exact`` is False, values are also binned to a small fraction of the bandwidth, so the cost no longer grows with
    cardinality. A series with fewer than two distinct values produces no rows.
    """
    series = [
        s
        for s in _compute_series_stats(df, columns, transforms)
        if s.count and s.low < s.high and s.std
    ]
    low = _series_constant_sql([s.low for s in series])
    high = _series_constant_sql([s.high for s in series])
    step = _series_constant_sql([(s.high - s.low) / (num_points - 1) for s in series])
    bandwidth = _series_constant_sql([s.bandwidth for s in series])
    cutoff = _series_constant_sql([s.reach for s in series])
    x = f"IF(position = {num_points - 1}, {high}, {low} + position * {step})"

    values = _explode_series_values(df, series)
    if exact:
        value_counts = values.groupBy("series", "value").count()
    else:
        bin_id = expr(f"floor((value - {low}) / {bandwidth} * {_CELLS_PER_BANDWIDTH})")
        value_counts = values.groupBy("series", bin_id).agg(
            avg("value").alias("value"), F.count("*").alias("count")
        )
    start_idx = f"int(greatest(floor((value - {cutoff} - {low}) / {step}), 0))"
    end_idx = f"int(least(ceil((value + {cutoff} - {low}) / {step}), {num_points - 1}))"
    kernels = value_counts.selectExpr(
        "*", f"explode(sequence({start_idx}, {end_idx})) AS position"
    ).selectExpr(
        "series",
        "position",
        f"count * exp(-power(({x} - value) / {bandwidth}, 2) / 2) AS mass",
    )
    scale = _series_constant_sql(
        [s.count * s.bandwidth * math.sqrt(2 * math.pi) for s in series]
    )
    return _total_by_position(kernels, series, num_points).selectExpr(
        "column_name",
        "transform",
        "position AS point_no",
        f"{x} AS x",
        f"{bandwidth} AS bandwidth",
        f"IF(mass / {scale} < {SMALLEST_DENSITY}, 0, mass / {scale}) AS density",
    )


def _compute_series_stats(
    df: DataFrame, columns: Sequence[str], transforms: Sequence[str]
) -> list[_Series]:
    require_columns(df, columns)
    keys = [(name, transform) for name in columns for transform in transforms]
    values = df.select(
        *(
            TRANSFORMS[kind](as_double(name)).alias(f"v{i}")
            for i, (name, kind) in enumerate(keys)
        )
    )
    row = values.selectExpr(
        *(
            f"struct(count({v}), min({v}), max({v}), stddev({v}))"
            for v in values.columns
        )
    ).first()
    return [_Series(*key, *stats) for key, stats in zip(keys, row)]


def _series_constant_sql(constants: Sequence[float]) -> str:
    return (
        f"CAST(array({', '.join(map(sql_double, constants))}) AS array<double>)[series]"
    )


def _explode_series_values(df: DataFrame, series: Sequence[_Series]) -> DataFrame:
    values = array(*(s.value for s in series)).cast("array<double>")
    return df.select(posexplode(values).alias("series", "value")).filter(
        "value IS NOT NULL"
    )


def _total_by_position(
    df: DataFrame, series: Sequence[_Series], num_positions: int
) -> DataFrame:
    """Sum ``mass`` by (series, position), zero-fill missing positions, and add the column and transform names."""
    zero_rows = [
        (series_id, position, 0)
        for series_id in range(len(series))
        for position in range(num_positions)
    ]
    zeros_df = local_table(
        df.sparkSession, zero_rows, "series int, position int, mass bigint"
    )
    name_cols = {
        field: get(
            lit([getattr(s, field) for s in series]).cast("array<string>"), "series"
        )
        for field in ("column_name", "transform")
    }
    return (
        df.union(zeros_df)
        .groupBy("series", "position")
        .agg(F.sum("mass").alias("mass"))
        .withColumns(name_cols)
    )

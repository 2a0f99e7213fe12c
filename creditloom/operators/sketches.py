"""Approximate profiling with mergeable sketches, which are built in one scan and shuffled instead of the rows.

Each scan task builds its own sketches. They are merged in two stages so that no single task receives them all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    inline,
    kll_sketch_agg_double,
    lit,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    try_divide,
    when,
    xxhash64,
)

from creditloom.columns import column, require_columns
from creditloom.functions.numbers import is_present, as_double, number_sql, sql_double
from creditloom.operators.distribution import with_fences

# A KLL sketch of this size has a rank error below 0.04%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8_192

# Distinct counts are exact up to 2^14 values, and have a standard error of 0.8% above that.
_LOG2_DISTINCT_SKETCH_SIZE = 14

_MERGE_GROUPS = 256


def group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and a partition-based salt, spreading the first-stage merge over a fixed number of buckets."""
    return df.withColumn("_merge_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        *keys, "_merge_group"
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the exact ``row_count`` and ``present_count`` and an array of quantile ``estimates`` for each column."""
    require_columns(df, columns)
    sketches = {
        name: kll_sketch_agg_double(as_double(name), _QUANTILE_SKETCH_SIZE)
        for name in columns
    }
    estimates = f"kll_sketch_get_quantile_double(sketch, array({', '.join(map(sql_double, probabilities))}))"
    return _sketch_columns(
        df, sketches, "kll_merge_agg_double", _QUANTILE_SKETCH_SIZE
    ).selectExpr(
        "column_name",
        "row_count",
        "present_count",
        f"IF(present_count > 0, {estimates}, NULL) AS estimates",
    )


def estimate_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return outlier bounds based on approximate quartiles, and the exact count of values outside those bounds."""
    quartiles_df = estimate_quantiles(df, columns, [0.25, 0.75]).selectExpr(
        "* EXCEPT (estimates)", "estimates[0] AS q1", "estimates[1] AS q3"
    )
    bounds_df = with_fences(quartiles_df)
    report_structs = []
    for row in bounds_df.collect():
        within_bounds = (
            f"BETWEEN {sql_double(row.lower_bound)} AND {sql_double(row.upper_bound)}"
        )
        literal_cols = (
            lit(row[name]).cast(data_type).alias(name)
            for name, data_type in bounds_df.dtypes
        )
        outlier_count = expr(
            f"count_if({number_sql(row.column_name)} NOT {within_bounds}) AS outlier_count"
        )
        report_structs.append(struct(*literal_cols, outlier_count))
    return (
        df.agg(array(*report_structs).alias("reports"))
        .select(inline("reports"))
        .withColumn("outlier_pct", try_divide("outlier_count", "row_count"))
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact ``present_count`` and a ``distinct_estimate`` for each column.

    A theta sketch retains the smallest hashes, so row order and duplicates do not affect the estimate.
    """
    hashes = {
        name: when(is_present(name, data_type), xxhash64(column(name)))
        for name, data_type in df.dtypes
    }
    sketches = {
        name: theta_sketch_agg(value, _LOG2_DISTINCT_SKETCH_SIZE)
        for name, value in hashes.items()
    }
    return _sketch_columns(
        df, sketches, "theta_union_agg", _LOG2_DISTINCT_SKETCH_SIZE
    ).selectExpr(
        "column_name",
        "present_count",
        "theta_sketch_estimate(sketch) AS distinct_estimate",
    )


def _sketch_columns(
    df: DataFrame, sketches: Mapping[str, Column], merge_func: str, sketch_size: int
) -> DataFrame:
    """Return one row (column_name, row_count, present_count, sketch) per sketched column, even for empty input."""
    dtypes = dict(df.dtypes)
    partial_aggs = [count("*").alias("rows")]
    final_aggs = []
    for i, (name, sketch) in enumerate(sketches.items()):
        partial_aggs += [
            sketch.alias(f"sketch{i}"),
            count_if(is_present(name, dtypes[name])).alias(f"present{i}"),
        ]
        final_aggs.append(
            struct(
                lit(name).alias("column_name"),
                expr("coalesce(sum(rows), 0) AS row_count"),
                expr(f"coalesce(sum(present{i}), 0) AS present_count"),
                expr(f"{merge_func}(sketch{i}, {sketch_size}) AS sketch"),
            )
        )
    partial_df = group_for_partial_merge(df).agg(*partial_aggs)
    return partial_df.agg(array(*final_aggs).alias("columns")).select(inline("columns"))

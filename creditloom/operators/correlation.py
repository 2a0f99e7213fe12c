"""Pearson, Spearman and Kendall correlation matrices over pairwise-complete rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from creditloom.columns import require_columns
from creditloom.functions.kernels import count_discordant, pair_moments
from creditloom.functions.numbers import number_sql
from creditloom.operators.joins import lookup_join
from creditloom.operators.ordering import OrderedRows, assign_range_ids
from creditloom.sources.tables import local_table
from creditloom.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    compute_task_count,
)


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], method: str = "pearson"
) -> DataFrame:
    """Return one row (column_a, column_b, pair_count, correlation) per ordered column pair, including the diagonal.

    Each pair uses the ``pair_count`` rows where neither value is missing. The correlation is null if either column is
    constant over those rows. ``method`` is ``pearson``, ``spearman`` or ``kendall`` (tau-b); all three are exact.
    """
    methods = {"pearson": _pearson, "spearman": _spearman, "kendall": _kendall}
    if method not in methods:
        raise ValueError(
            f"Unknown correlation method {method!r}; choose one of {', '.join(methods)}."
        )
    require_columns(df, columns)
    coefficients = methods[method](df, columns)
    # There is at most one result per pair of columns; pairs without complete rows have none.
    entries = [
        (pair_id, columns[row_idx], columns[col_idx])
        for pair_id, (a, b) in enumerate(_pairs(columns))
        for row_idx, col_idx in sorted({(a, b), (b, a)})
    ]
    return (
        local_table(
            df.sparkSession, entries, "pair int, column_a string, column_b string"
        )
        .join(broadcast(coefficients), "pair", "left")
        .selectExpr(
            "column_a",
            "column_b",
            "coalesce(pair_count, 0) AS pair_count",
            """CASE WHEN coefficient IS NULL THEN NULL WHEN column_a = column_b THEN 1D
                    ELSE greatest(-1D, least(1D, coefficient)) END AS correlation""",
        )
    )


def _pearson(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r by merging per-task moments, using matrix products to avoid exploding rows per pair."""
    fields = [
        "n",
        "products",
        *(
            f"{side}_{name}"
            for side in "xy"
            for name in ("mean", "squares", "low", "high")
        ),
    ]
    moments = df.selectExpr(
        *(f"{number_sql(name)} AS x{i}" for i, name in enumerate(columns))
    ).mapInArrow(
        partial(pair_moments, width=len(columns)),
        f"pair int, {', '.join(f'{name} double' for name in fields)}",
    )
    pooled_mean = (
        "sum(n * {0}_mean) OVER (PARTITION BY pair) / sum(n) OVER (PARTITION BY pair)"
    )
    deviations = (
        f"{side}_mean - {pooled_mean.format(side)} AS d{side}" for side in "xy"
    )
    denominator = " * ".join(
        f"sqrt(sum({side}_squares + n * d{side} * d{side}))" for side in "xy"
    )
    has_variance = "min(x_low) < max(x_high) AND min(y_low) < max(y_high)"
    return (
        moments.selectExpr("*", *deviations)
        .groupBy("pair")
        .agg(
            expr("bigint(sum(n)) AS pair_count"),
            expr(
                f"IF({has_variance}, try_divide(sum(products + n * dx * dy), {denominator}), NULL) AS coefficient"
            ),
        )
    )


def _pairs(columns: Sequence[str]) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(len(columns)), 2))


def _explode_column_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each row into one (pair, diagonal, x, y) row per column pair, dropping pairs with a missing value."""
    x_indices, y_indices = (
        f"array({', '.join(map(str, indices))})" for indices in zip(*_pairs(columns))
    )
    return (
        df.selectExpr(f"array({', '.join(map(number_sql, columns))}) AS values")
        .selectExpr("values", f"posexplode({x_indices}) AS (pair, a)")
        .selectExpr(
            "pair",
            f"a = {y_indices}[pair] AS diagonal",
            "values[a] AS x",
            f"values[{y_indices}[pair]] AS y",
        )
        .dropna()
    )


def _spearman(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman's rho by ranking distinct values and correlating the ranks over weighted (x, y) cells."""
    cells = checkpoint(_count_cells(_explode_column_pairs(df, columns)))
    off_diagonal = cells.filter("NOT diagonal")
    ordered = OrderedRows(_marginal_counts(off_diagonal), ["pair", "side"], ["value"])
    ranks = ordered.with_running_totals("weight")
    for side in "xy":
        # Assign tied values their average rank, then subtract the overall mean rank.
        centred_rank = f"weight_before + (weight - weight_total) / 2 AS rank_{side}"
        side_ranks = ranks.filter(col("side") == side)
        side_ranks = side_ranks.selectExpr(
            "pair", f"value AS {side}", centred_rank, f"cells AS cells_{side}"
        )
        off_diagonal = lookup_join(
            off_diagonal, side_ranks, ["pair", side], row_count=f"cells_{side}"
        )
    coefficients = off_diagonal.groupBy("pair").agg(
        expr("sum(weight) AS pair_count"),
        expr(
            """try_divide(sum(weight * rank_x * rank_y),
                          sqrt(sum(weight * rank_x * rank_x) * sum(weight * rank_y * rank_y))) AS coefficient"""
        ),
    )
    return coefficients.union(_self_correlations(cells))


def _kendall(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Kendall's tau-b by counting discordant row pairs and deriving concordant pairs from the tie counts."""
    metric_exprs = {
        "count": expr("count_if(NOT diagonal)"),
        "column_pairs": expr("coalesce(max(pair) + 1, 0)"),
    }
    cells, metrics = checkpoint_with_metrics(
        _count_cells(_explode_column_pairs(df, columns)), **metric_exprs
    )
    off_diagonal = cells.filter("NOT diagonal").drop("diagonal")
    # Use decimals: squared counts can overflow 64 bits, and doubles would lose precision when subtracted.
    square_sql = (
        "CAST(weight AS DECIMAL(18, 0)) * CAST(weight AS DECIMAL(18, 0)) AS square"
    )
    squared_counts = _marginal_counts(off_diagonal).selectExpr(
        "pair", "side", "weight", square_sql
    )
    squared_counts = squared_counts.union(
        off_diagonal.selectExpr("pair", "'xy'", "weight", square_sql)
    )
    ties = squared_counts.groupBy("pair").agg(
        expr("sum(weight) FILTER (WHERE side = 'xy') AS pair_count"),
        *(
            expr(f"sum(square) FILTER (WHERE side = '{side}') AS tied_{side}")
            for side in ("x", "y", "xy")
        ),
    )
    partial_counts = _discordant_pairs(off_diagonal, **metrics)
    discordant_counts = partial_counts.groupBy("pair").agg(
        F.sum("discordant").alias("discordant")
    )
    return (
        ties.join(broadcast(discordant_counts), "pair")
        .selectExpr(
            "*",
            "CAST(pair_count AS DECIMAL(18, 0)) * CAST(pair_count AS DECIMAL(18, 0)) AS every",
        )
        .selectExpr(
            "pair",
            "pair_count",
            """try_divide(double(every - tied_x - tied_y + tied_xy) - 4 * discordant,
                          sqrt(double(every - tied_x) * double(every - tied_y))) AS coefficient""",
        )
        .union(_self_correlations(cells))
    )


def _discordant_pairs(cells: DataFrame, count: int, column_pairs: int) -> DataFrame:
    """Return partial counts that sum to the number of discordant row pairs for each column pair.

    Cells are range-partitioned into equal-sized buckets twice, by x and by y. Cells in the same x bucket are compared
    in that bucket's task; cells that share only a y bucket are compared in the y bucket's task. All other pairs
    depend only on bucket order, so they are counted recursively on the much smaller grid of buckets.
    """
    num_buckets = min(
        compute_task_count(cells.sparkSession, count),
        math.isqrt(max(count - column_pairs, 0)) // 2,
    )
    schema = "pair int, discordant double"
    if num_buckets <= 1:
        return cells.groupBy("pair").applyInArrow(count_discordant, schema)
    bucketed = assign_range_ids(cells, ["pair", "x", "y"], num_buckets, "x_slab")
    bucketed = assign_range_ids(bucketed, ["pair", "y", "x"], num_buckets, "y_slab")
    x_buckets = bucketed.selectExpr("x_slab AS task", "pair", "x", "y", "weight")
    y_buckets = bucketed.selectExpr(
        f"{num_buckets} + y_slab", "pair", "double(x_slab)", "y", "weight"
    )
    bucket_groups = (
        x_buckets.union(y_buckets)
        .repartitionById(2 * num_buckets, "task")
        .groupBy("task", "pair")
    )
    grid = bucketed.groupBy(
        "pair", expr("double(x_slab) AS x"), expr("double(y_slab) AS y")
    )
    grid_counts = _discordant_pairs(
        *checkpoint_with_count(grid.agg(F.sum("weight").alias("weight"))), column_pairs
    )
    return bucket_groups.applyInArrow(count_discordant, schema).union(grid_counts)


def _count_cells(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("pair", "diagonal", "x", "y").agg(
        F.count("*").alias("weight")
    )


def _marginal_counts(cells: DataFrame) -> DataFrame:
    unpivot_sql = "inline(array(struct('x' AS side, x AS value), struct('y' AS side, y AS value)))"
    return (
        cells.selectExpr("pair", "weight", unpivot_sql)
        .groupBy("pair", "side", "value")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("cells"))
    )


def _self_correlations(cells: DataFrame) -> DataFrame:
    return (
        cells.filter("diagonal")
        .groupBy("pair")
        .agg(F.sum("weight"), expr("IF(count(*) > 1, 1D, NULL)"))
    )

"""Counts, rankings and diversity metrics for categorical columns. Matching is exact; empty strings count as values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    row_number,
    when,
)

from creditloom.columns import is_numeric, quoted, require_columns
from creditloom.operators.distribution import pad_missing_columns
from creditloom.operators.joins import lookup_join


def count_categories(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **aggs: Column
) -> DataFrame:
    """Count categories in a single pass, returning one row per (``by``, column_name, category).

    Values are cast to string, and nulls are included. ``aggs`` are the aggregates to compute for each category;
    the default is ``row_count`` only.
    """
    require_columns(df, [*columns, *by])
    aggs = aggs or {"row_count": count("*")}
    categories_sql = ", ".join(_text_sql(df, name) for name in columns)
    return (
        df.select(
            "*",
            expr(
                f"posexplode(CAST(array({categories_sql}) AS array<string>)) AS (_column, _category)"
            ),
        )
        .groupBy(*by, "_column", "_category")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .select(
            *by,
            get(lit(list(columns)).cast("array<string>"), "_column").alias(
                "column_name"
            ),
            expr("_category AS category"),
            *aggs,
        )
    )


def natural_order(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a sort key to use before ``category`` so that categories of numeric columns sort numerically."""
    numeric_cols = [name for name in columns if is_numeric(df, name)]
    return when(
        col("column_name").isin(numeric_cols), col("category").try_cast("double")
    )


def category_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null category's row count and its ``share`` of the column's non-null rows."""
    counts = count_categories(df, columns).dropna()
    # Broadcast the totals (one row per column). A window would put each column's categories in a single task.
    column_totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    return counts.join(broadcast(column_totals), "column_name").selectExpr(
        "column_name", "category", "row_count", "row_count / total AS share"
    )


def commonest_categories(
    df: DataFrame, columns: Sequence[str], top_n: int = 4
) -> DataFrame:
    """Return each column's most frequent non-null categories by 1-based ``place``, breaking ties lexicographically."""
    # Spark pushes the rank limit below the shuffle, so each task shuffles only its local top N.
    rank_window = Window.partitionBy("column_name").orderBy(
        desc("row_count"), "category"
    )
    return (
        count_categories(df, columns)
        .dropna()
        .select(
            "column_name",
            row_number().over(rank_window).alias("place"),
            "category",
            "row_count",
        )
        .filter(col("place") <= top_n)
    )


def category_diversity(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the cardinality, top category share and entropy (in nats) of each column's non-null values.

    Rows with a null in any ``by`` column are excluded.
    """
    counts = count_categories(df, columns, by)
    if not by:
        counts = pad_missing_columns(counts, columns)
    counts = counts.withColumn("n", expr("IF(category IS NULL, NULL, row_count)"))
    # Aggregating the null check prevents predicate pushdown, which would evaluate a derived key twice per row.
    keys_not_null = " AND ".join(
        ["true", *(f"{quoted(name)} IS NOT NULL" for name in by)]
    )
    diversity = counts.groupBy(*by, "column_name").agg(
        expr("count(n) AS num_categories"),
        expr("max(n) / sum(n) AS top_category_pct"),
        expr("IF(count(n) = 1, 0, ln(sum(n)) - sum(n * ln(n)) / sum(n)) AS entropy"),
        expr(f"any({keys_not_null}) AS _has_group"),
    )
    return diversity.filter("_has_group").drop("_has_group")


def join_category_table(
    df: DataFrame, name: str, lookup: DataFrame, table_bytes: int, source: DataFrame
) -> DataFrame:
    """Null-safe left join a lookup table of known size, with one row per ``category``, on the column ``name``.

    ``source`` is the table ``df`` is derived from. It is used to find hot keys if ``lookup`` is too large to broadcast.
    """

    def add_key(input_df: DataFrame, key_sql: str) -> DataFrame:
        return input_df.withColumn(
            "_category", expr(f"coalesce(concat('=', {key_sql}), '')")
        )

    key = _text_sql(df, name)
    lookup = add_key(lookup, "category").drop("category")
    joined = lookup_join(
        add_key(df, key),
        lookup,
        ["_category"],
        count_in=add_key(source, key),
        table_bytes=table_bytes,
    )
    return joined.drop("_category")


def _text_sql(df: DataFrame, name: str) -> str:
    is_float = df.schema[name].dataType.simpleString() in ("float", "double")
    return f"CAST({f'nanvl({quoted(name)}, NULL)' if is_float else quoted(name)} AS STRING)"

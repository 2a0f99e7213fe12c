"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, transform, xxhash64

from creditloom.columns import column, quoted
from creditloom.operators.joins import broadcast_if_small

ROW = "row"
KEY = "key"


def pack(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest each input row in a struct alongside the operator's temporary columns to avoid name collisions."""
    return df.select(
        struct("*").alias(ROW),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def field(name: str) -> Column:
    """Reference an input column in a packed DataFrame."""
    return col(ROW)[name]


def unpack(
    packed: DataFrame, result_columns: dict[str, Column] | None = None
) -> DataFrame:
    """Restore the input columns. Each result column is appended, or overwrites the column of the same name."""
    row = col(ROW)
    for name, value in (result_columns or {}).items():
        row = row.withField(quoted(name), value)
    return packed.select(row.alias(ROW)).select(f"{ROW}.*")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that handles null and non-unique ids. It sorts by id, nulls last; duplicate rows share a key."""
    doc_id = column(id_column)
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(column(text_column)).alias("digest"),
    )


def join_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Pack the documents and left join ``results``, which has one row per key and is broadcast if small enough."""
    return pack(docs, **{KEY: key}).join(broadcast_if_small(results), KEY, "left")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]

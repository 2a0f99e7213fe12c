"""Numeric expressions for missing values, the signed logarithm and strict parsing of numeric strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, log1p, signum

from creditloom.columns import quoted

INTEGER_TEXT = r"^[+-]?\d++\z"
DECIMAL_TEXT = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def sql_double(value: float | None) -> str:
    """Format a Python number as a SQL expression that evaluates to exactly the same double."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"


def number_sql(name: str) -> str:
    """Return the SQL expression for :func:`as_double`."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def as_double(name: str) -> Column:
    """Cast a column to double, converting NaN to null so that aggregates ignore both."""
    return expr(number_sql(name))


def is_present(name: str, data_type: str) -> Column:
    """Return whether a column of the given SQL type is neither null nor NaN."""
    value = number_sql(name) if data_type in ("float", "double") else quoted(name)
    return expr(f"{value} IS NOT NULL")


def signed_log(value: Column) -> Column:
    """Compute sign(x) * ln(1 + |x|), which compresses heavy tails while preserving sign and order."""
    return signum(value) * log1p(F.abs(value))


def parse_integer(name: str) -> Column:
    """Parse an optionally signed digit string as a bigint. Return null on invalid input or overflow."""
    text = quoted(name)
    return expr(f"IF({text} RLIKE r'{INTEGER_TEXT}', try_cast({text} AS BIGINT), NULL)")


def parse_decimal(name: str) -> Column:
    """Parse a decimal string (optional sign and exponent) as a finite double, or null on invalid input or overflow."""
    text = quoted(name)
    value = f"try_cast({text} AS DOUBLE)"
    return expr(
        f"IF({text} RLIKE r'{DECIMAL_TEXT}' AND abs({value}) < double('inf'), {value}, NULL)"
    )

"""Parse the JSON bodies of scoring requests and validate them against the request schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
    xxhash64,
)


class RequestField(NamedTuple):
    """A field of the request body and the column it maps to."""

    name: str
    column: str
    integer: bool
    required: bool


# The schema of a scoring request.
REQUEST_FIELDS = (
    RequestField("CustomerId", "customer_id", integer=True, required=True),
    RequestField(
        "TotalTransactionAmount",
        "total_transaction_amount",
        integer=False,
        required=True,
    ),
    RequestField(
        "AvgTransactionAmount", "avg_transaction_amount", integer=False, required=True
    ),
    RequestField("TransactionCount", "transaction_count", integer=True, required=True),
    RequestField(
        "TransactionStdAmount", "std_transaction_amount", integer=False, required=True
    ),
    RequestField("TransactionHour", "transaction_hour", integer=True, required=False),
    RequestField("TransactionDay", "transaction_day", integer=True, required=False),
    RequestField("TransactionMonth", "transaction_month", integer=True, required=False),
    RequestField("TransactionYear", "transaction_year", integer=True, required=False),
)
RECORD_COLUMNS = tuple(field.column for field in REQUEST_FIELDS)

_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Matches the next number that is outside a string and not in key position. Captures the preceding text and the number.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})(?!\s*+:)'
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate each ``body`` in a batch or stream, adding ``is_valid``, ``failed_fields`` and the typed columns.

    ``failed_fields`` is ``"body"`` if the body is not a single strict JSON object; otherwise it lists the invalid
    fields. Invalid requests keep their body and have null typed columns; valid requests have a null body.
    """
    passthrough_columns = [name for name in requests.columns if name != "body"]
    failed_fields = concat_ws(
        ",", *(when(_is_invalid(field), field.name) for field in REQUEST_FIELDS)
    )
    validation_result = struct(
        expr("failures = '' AS is_valid"),
        expr("IF(failures = '', NULL, failures) AS failed_fields"),
        *(
            expr(f"IF(failures = '', {name}, NULL) AS {name}")
            for name in RECORD_COLUMNS
        ),
    )
    return (
        _with_field_texts(requests)
        .withColumns({field.column: _parse_field(field) for field in REQUEST_FIELDS})
        .withColumn("failures", when(col("is_object"), failed_fields).otherwise("body"))
        # The generator blocks predicate pushdown, which would otherwise re-parse the body for every field.
        .select(*passthrough_columns, "body", inline(array(validation_result)))
        .withColumn("body", expr("IF(is_valid, NULL, body)"))
    )


def with_status(validated_df: DataFrame) -> DataFrame:
    """Add the ``status`` column used to partition the output into accepted and rejected requests."""
    return validated_df.withColumn(
        "status", expr("IF(is_valid, 'accepted', 'rejected')")
    )


def _with_field_texts(requests: DataFrame) -> DataFrame:
    """Add a string column for each request field, and a flag for whether the body is exactly one JSON object.

    ``from_json`` ignores anything after the first value, so the body is parsed as the middle of a three-element array,
    between two sentinels. The sentinels contain the body's hash, so the body cannot spoof them. Numbers are quoted
    before parsing because Spark would otherwise round them to double precision.
    """
    sentinel = concat(lit('{"seal":"'), "seal", lit('"}'))
    body = regexp_replace("body", _NEXT_NUMBER, '$1"$2"')
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), body, lit(","), sentinel, lit("]}")
    )
    fields = ", ".join(f"{field.name}: string" for field in REQUEST_FIELDS)
    parsed = from_json(
        wrapped,
        f"items array<struct<seal: string, {fields}>>, broken string",
        _STRICT_JSON,
    )
    is_object = expr(
        """parsed.broken IS NULL AND size(parsed.items) = 3 AND get(parsed.items, 1) IS NOT NULL
           AND get(parsed.items, 0).seal = seal AND get(parsed.items, 2).seal = seal"""
    )
    raw_fields = {
        field.name: expr(f"get(parsed.items, 1).{field.name}")
        for field in REQUEST_FIELDS
    }
    return (
        requests.withColumn("seal", xxhash64("body").cast("string"))
        .withColumn("parsed", parsed)
        .withColumns({"is_object": is_object, **raw_fields})
    )


def _parse_field(field: RequestField) -> Column:
    """Parse a field as a number, returning null if it is not a finite JSON number of the declared type."""
    text = field.name
    is_number = rf"{text} RLIKE r'^{_NUMBER}\z'"
    if not field.integer:
        return expr(
            f"IF({is_number} AND abs(double({text})) < double('inf'), double({text}), NULL)"
        )
    return expr(
        f"IF({is_number}, coalesce(try_cast({text} AS BIGINT), {_parse_integer_sql(text)}), NULL)"
    )


def _parse_integer_sql(text: str) -> str:
    """Build SQL that parses a JSON number as a bigint without rounding, or null if it is fractional or overflows."""
    digits = f"replace(regexp_extract({text}, '^[^eE]*', 0), '.')"
    significant = f"trim(TRAILING '0' FROM {digits})"
    scale = rf"length(regexp_extract({text}, r'\.(\d+)'))"
    exponent = f"double(regexp_extract({text} || 'e0', '[eE]([^e]+)'))"
    zeros = f"({exponent} - {scale} + length({digits}) - length({significant}))"
    return f"""CASE WHEN {significant} IN ('', '-') THEN 0
        WHEN {zeros} >= 0 AND {zeros} < 19 THEN try_cast({significant} || repeat('0', int({zeros})) AS BIGINT) END"""


def _is_invalid(field: RequestField) -> Column:
    parsed_is_null = isnull(field.column)
    return parsed_is_null if field.required else parsed_is_null & isnotnull(field.name)

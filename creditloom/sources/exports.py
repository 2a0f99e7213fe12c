"""Parse CSV payment exports into typed columns and quarantine invalid lines.

Exports are read as text, so files of any size are splittable and rejected lines keep their raw text. A cheap first pass
finds the headers, and a second assigns each line a ``status``. The output is partitioned by status: ``status=accepted``
is the typed table and ``status=rejected`` is the quarantine, and both are committed in the same write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    from_csv,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from creditloom.functions.numbers import parse_decimal, parse_integer
from creditloom.sources.archives import restore_files
from creditloom.sources.csv import DIALECT, infer_types, nullify_missing_markers
from creditloom.sources.files import require_path
from creditloom.sources.tables import PAYMENT_TYPES, save_table
from creditloom.workspace import checkpoint_with_metrics

# Maps export header fields, in file order, to payment column names.
EXPORT_FIELDS = {
    "TransactionId": "transaction_id",
    "CustomerId": "customer_id",
    "Amount": "amount",
    "Value": "txn_value",
    "TransactionStartTime": "transaction_start_time",
    "CurrencyCode": "currency_code",
    "CountryCode": "country_code",
    "ProductCategory": "product_category",
    "ChannelId": "channel_id",
    "ProviderId": "provider_id",
    "PricingStrategy": "pricing_strategy",
}
HEADER = ",".join(EXPORT_FIELDS)
_HEADER_VARIANTS = (HEADER, ",".join(f'"{field}"' for field in EXPORT_FIELDS))

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WELL_QUOTED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD}){{0,{len(EXPORT_FIELDS) - 1}}}+\z"

_PARSERS = {
    "bigint": (parse_integer, "a 64-bit integer"),
    "double": (parse_decimal, "a finite decimal number"),
}
_RESTORED_PART = r"^file_name=([^/]++)/part=\d++/"


def with_payment_names(df: DataFrame) -> DataFrame:
    """Rename export header fields, such as ``CustomerId``, to the payment column names that jobs use."""
    return df.withColumnsRenamed(EXPORT_FIELDS)


def restore_exports(archive: DataFrame, folder: str) -> None:
    """Restore export files from an archive table of (file_name, line_no, line_text)."""
    restore_files(archive, "line_no", "line_text", folder)


def read_lines(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the lines of all exports at ``path``, with the columns returned by :func:`add_file_metadata`."""
    return add_file_metadata(
        spark.read.text(
            require_path(spark, path), lineSep="\n", recursiveFileLookup=True
        )
    )


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return ``line_text``, ``file_path`` and ``in_first_split`` for each line of a batch or streaming text source."""
    return text_df.selectExpr(
        "IF(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line_text",
        "_metadata.file_path",
        "_metadata.file_block_start = 0 AS in_first_split",
    )


def split_fields(lines: DataFrame) -> DataFrame:
    """Add one string column per header field, and a ``shape_problem`` error message for malformed lines."""
    line = col("line_text")
    format_error = (
        when(line.rlike(_WELL_FORMED), None)
        .when(line.rlike(_WELL_QUOTED), "too many fields")
        .otherwise("broken quoting")
    )
    schema = ", ".join(f"{field} string" for field in EXPORT_FIELDS)
    return (
        lines.withColumn("shape_problem", format_error)
        .withColumn(
            "fields", from_csv(when(isnull("shape_problem"), line), schema, DIALECT)
        )
        .withColumns(
            {
                field: nullify_missing_markers(col(f"fields.{field}"))
                for field in EXPORT_FIELDS
            }
        )
        .drop("fields")
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Validate export lines, assigning each its ``file_name`` and a status: header, empty, accepted or rejected.

    ``lines`` must cover whole files and have the columns returned by :func:`add_file_metadata`.
    Accepted lines have the typed payment columns; rejected lines have their raw text and a reason. If a file does not
    start with the expected header, its schema is unknown, so all its lines are rejected. Repeated headers are also
    rejected.
    """
    headers, headerless_files = _find_headers(lines)
    header_error = when(
        col("file_path").isin(headerless_files), "file lacks the expected header"
    )
    typed_columns = []
    errors = [header_error, col("shape_problem")]
    for field, name in EXPORT_FIELDS.items():
        if PAYMENT_TYPES[name] in _PARSERS:
            parse, expected = _PARSERS[PAYMENT_TYPES[name]]
            typed_columns.append(parse(field).alias(f"typed_{name}"))
            parse_failed = expr(f"{field} IS NOT NULL AND typed_{name} IS NULL")
            errors.append(when(parse_failed, f"{field} is not {expected}"))
        else:
            typed_columns.append(col(field).alias(f"typed_{name}"))
    status = expr(
        "CASE WHEN line_text = '' THEN 'empty' WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END"
    )
    return (
        split_fields(lines.filter(~col("line_text").isin(*_HEADER_VARIANTS)))
        .select("*", *typed_columns)
        .withColumn("reason", coalesce(*errors))
        .withColumn("status", status)
        .unionByName(headers, allowMissingColumns=True)
        .withColumn("file_name", _export_name(col("file_path")))
        .selectExpr(
            "file_name",
            *(
                f"IF(status = 'accepted', typed_{name}, NULL) AS {name}"
                for name in PAYMENT_TYPES
            ),
            *(
                f"IF(status = 'rejected', {name}, NULL) AS {name}"
                for name in ("line_text", "reason")
            ),
            "status",
        )
    )


def ingest_exports(
    spark: SparkSession, path: str | None, destination: str
) -> DataFrame:
    """Validate the exports at ``path``, overwrite ``destination`` partitioned by status, and return the result."""
    return save_table(
        check_lines(read_lines(spark, path)), destination, partition_by=["status"]
    )


def accepted_payments(validated_df: DataFrame) -> DataFrame:
    """Return one typed payment row per accepted line."""
    return validated_df.filter("status = 'accepted'").select(*PAYMENT_TYPES)


def quarantined_lines(validated_df: DataFrame) -> DataFrame:
    """Return (file_name, line_text, reason) for each rejected line."""
    return validated_df.filter("status = 'rejected'").select(
        "file_name", "line_text", "reason"
    )


def reconcile_line_counts(validated_df: DataFrame) -> DataFrame:
    """Return each export's line counts by status, which sum to its total line count, and its total accepted amount."""
    return validated_df.groupBy("file_name").agg(
        expr("count_if(status = 'accepted') AS accepted_rows"),
        expr("count_if(status = 'rejected') AS rejected_rows"),
        expr("count_if(status = 'header') AS header_lines"),
        expr("count_if(status = 'empty') AS empty_lines"),
        expr("coalesce(sum(amount), 0) AS total_amount"),
    )


def infer_export_types(archive: DataFrame) -> DataFrame:
    """Infer the field types of each archived export from all of its well-formed data lines."""
    # Keep the header as a row of nulls so that exports without data lines are still reported.
    lines = archive.select(
        "file_name", when(col("line_no") > 1, col("line_text")).alias("line_text")
    )
    return infer_types(split_fields(lines), list(EXPORT_FIELDS), by=["file_name"])


def _find_headers(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return all header lines with their status and reason, and the paths of files that do not start with a header."""
    header = when(col("line_text").isin(*_HEADER_VARIANTS), col("line_text"))
    line_groups = (
        lines.filter("line_text != ''")
        .withColumn("place", when(col("in_first_split"), monotonically_increasing_id()))
        .groupBy("file_path", header.alias("line_text"))
        .agg(count("*").alias("copies"), F.min("place").alias("place"))
        .withColumn(
            "opens",
            col("place").eqNullSafe(
                F.min("place").over(Window.partitionBy("file_path"))
            ),
        )
    )
    headerless_files = expr(
        "collect_set(IF(opens AND line_text IS NULL, file_path, NULL))"
    )
    line_groups, metrics = checkpoint_with_metrics(
        line_groups, foreign=headerless_files
    )
    occurrences = line_groups.filter("line_text IS NOT NULL").selectExpr(
        "*", "explode(sequence(1, copies)) AS copy"
    )
    headers = occurrences.selectExpr(
        *("file_path", "line_text"),
        "IF(opens AND copy = 1, 'header', 'rejected') AS status",
        "'repeated header' AS reason",
    )
    return headers, metrics["foreign"]


def _export_name(file_path: Column) -> Column:
    """Extract the file name from a path, or the original export name if the file is a restored part."""
    restored = regexp_extract(substring_index(file_path, "/", -3), _RESTORED_PART, 1)
    return _url_decode(
        when(restored != "", _url_decode(restored)).otherwise(
            substring_index(file_path, "/", -1)
        )
    )


def _url_decode(path_part: Column) -> Column:
    return url_decode(replace(path_part, lit("+"), lit("%2B")))

"""Read and write CSV files with headers, and infer column types from all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    left,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructType

from creditloom.columns import column, quoted
from creditloom.functions.numbers import is_present, parse_decimal, parse_integer
from creditloom.functions.times import parse_iso_time
from creditloom.sources.files import get_overwrite_writer, require_path

# Field values that are treated as missing.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A multiline CSV file is not splittable and is read by a single task, so limit the file size on write.
MAX_RECORDS_PER_FILE = 1_000_000

# Spark reads a quoted empty field as null unless nullValue is overridden. The sentinel uses Unicode noncharacters.
_NULL_SENTINEL = "\ufdd0\ufdef"

_TYPES_BY_WIDTH = ("bigint", "double", "string")

# Holds the raw text of a record whose field count does not match the header.
_CORRUPT_RECORD_COLUMN = "_misfit_record"

# Matches a quoted field, or one that does not start with a quote.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def nullify_missing_markers(
    text: Column, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    return when(~text.isin(*markers), text) if markers else text


def write_csv(df: DataFrame | None, path: str) -> None:
    """Write ``df`` as UTF-8 CSV files with headers, creating parent folders and overwriting existing output."""
    if df is None:
        raise ValueError("There is no table to save.")
    if not path:
        raise ValueError("An output path is required.")
    get_overwrite_writer(df, path).options(
        **DIALECT,
        header=True,
        lineSep="\n",
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
    ).csv(str(path))


def read_csv(
    spark: SparkSession,
    path: str | None,
    schema: StructType | str | None = None,
    missing: Sequence[str] = MISSING_MARKERS,
    multiline: bool | None = None,
    line_break: str | None = None,
) -> DataFrame:
    """Read a CSV file with a header, or a folder of them recursively, validating every record.

    Extra fields and unclosed quotes raise ValueError; short records are padded with nulls. Without a ``schema``, each
    column is inferred as bigint, double or string from all of its values. With one, a mismatched header or value
    fails the job. Values listed in ``missing`` become null. Files with line breaks inside quoted fields are not
    splittable. They are detected by default, and rejected if ``multiline`` is False. ``line_break`` is detected if
    not given.
    """
    path = require_path(spark, path)
    reader = _reader(spark, _has_multiline_fields(spark, path, multiline), line_break)
    reader.options(
        recursiveFileLookup=True,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        unescapedQuoteHandling="RAISE_ERROR",
    )
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = reader.csv(path).columns if schema is None else schema.names
    raw_df = reader.schema(
        ", ".join(f"{quoted(name)} string" for name in [*names, _CORRUPT_RECORD_COLUMN])
    ).csv(path)
    text_df = raw_df.select(
        *(nullify_missing_markers(column(name), missing).alias(name) for name in names),
        _CORRUPT_RECORD_COLUMN,
    )

    # Spark checks a record's field count only when it parses all fields, so this pass must reference every column.
    has_extra_fields = ~col(_CORRUPT_RECORD_COLUMN).rlike(
        rf"^[\r\n]*+{_FIELD}(?:,{_FIELD}){{0,{len(names) - 1}}}+[\r\n]*+\z"
    )
    widths = (
        F.max(_type_width(name)) if schema is None else count(column(name))
        for name in names
    )
    bad_record, *widths = text_df.agg(
        F.min(when(has_extra_fields, left(_CORRUPT_RECORD_COLUMN, lit(200)))), *widths
    ).first()
    if bad_record is not None:
        raise ValueError(
            f"{path} has a record with surplus fields, beyond its header's {len(names)}: {bad_record!r}"
        )
    if schema is None:
        types = [
            "double" if width is None else _TYPES_BY_WIDTH[width] for width in widths
        ]
    else:
        types = [field.dataType.simpleString() for field in schema]
    return text_df.select(
        *(
            _convert(*spec).alias(spec[0].removeprefix("\N{BOM}"))
            for spec in zip(names, types)
        )
    )


def save_csv(df: DataFrame | None, path: str, missing: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` with :func:`write_csv` and read it back with the same schema.

    The round trip is lossless unless ``missing`` lists markers, in which case those values and NaN become null.
    """
    write_csv(df, path)
    saved = load_saved_csv(df.sparkSession, path, df.schema)
    if not missing:
        return saved
    return saved.select(
        *(
            _normalise_missing(name, data_type, missing)
            for name, data_type in saved.dtypes
        )
    )


def load_saved_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_csv` without converting empty strings or missing-value markers to null."""
    reader = _reader(spark, multiline=True, line_break="\n").option("mode", "FAILFAST")
    return reader.schema(schema).csv(require_path(spark, path))


def infer_types(
    text_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values of each column, per ``by`` group.

    Nulls never widen a type, and an all-null column is inferred as double.
    """
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            F.max(_type_width(name)).alias("width"),
            count(column(name)).alias("present_count"),
        )
        for position, name in enumerate(columns, start=1)
    ]
    inferred_type = coalesce(get(lit(list(_TYPES_BY_WIDTH)), "width"), lit("double"))
    return (
        text_df.groupBy(*by)
        .agg(array(*column_stats).alias("findings"))
        .select(*by, inline("findings"))
        .select(
            *by,
            "column_name",
            "position",
            inferred_type.alias("inferred_type"),
            "present_count",
        )
    )


def _reader(spark: SparkSession, multiline: bool, line_break: str | None):
    reader = spark.read.options(
        **DIALECT,
        header=True,
        enforceSchema=False,
        multiLine=multiline,
        nullValue=_NULL_SENTINEL,
        timeZone="UTC",
    )
    return reader.option("lineSep", line_break) if line_break else reader


def _has_multiline_fields(
    spark: SparkSession, path: str, multiline: bool | None
) -> bool:
    """Return whether to read in multiline mode. Counting quotes per line keeps the scan splittable at any file size."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    if lines.isEmpty():
        raise ValueError(f"{path} holds no CSV file with a header.")
    is_complete_record = col("value").rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z")
    flagged_files = (
        lines.filter(
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
        )
        .groupBy(col("_metadata.file_path"))
        .agg(count("*").alias("quotes"), bool_and(is_complete_record).alias("whole"))
        .filter("NOT whole")
    )
    multiline_file, malformed_file = flagged_files.selectExpr(
        "min(file_path)", "min(IF(quotes % 2 = 1, file_path, NULL))"
    ).first()
    if malformed_file:
        raise ValueError(f"{malformed_file} has an unclosed quote.")
    if multiline_file and multiline is False:
        raise ValueError(
            f"{multiline_file} has a line with an unclosed quote. If fields hold line breaks, set multiline."
        )
    return bool(multiline_file or multiline)


def _type_width(name: str) -> Column:
    return (
        when(parse_integer(name).isNotNull(), _TYPES_BY_WIDTH.index("bigint"))
        .when(parse_decimal(name).isNotNull(), _TYPES_BY_WIDTH.index("double"))
        .when(column(name).isNotNull(), _TYPES_BY_WIDTH.index("string"))
    )


def _convert(name: str, data_type: str) -> Column:
    text = column(name)
    if data_type == "string":
        return text
    value = (
        parse_iso_time(name) if data_type == "timestamp" else text.try_cast(data_type)
    )
    cast_error = raise_error(
        concat(lit(f"Column {name} holds a value that is no {data_type}: "), text)
    )
    return coalesce(value, when(text.isNotNull(), cast_error))


def _normalise_missing(name: str, data_type: str, markers: Sequence[str]) -> Column:
    if data_type == "string":
        return nullify_missing_markers(column(name), markers).alias(name)
    return when(is_present(name, data_type), column(name)).alias(name)

"""Read and write the payment platform's Parquet tables, and build small DataFrames from fitted state."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.columns import CATEGORY_COLUMNS, require_columns
from creditloom.sources.files import is_complete, get_overwrite_writer, require_path

PAYMENT_TYPES = {
    "transaction_id": "bigint",
    "customer_id": "bigint",
    "amount": "double",
    "txn_value": "bigint",
    "transaction_start_time": "string",
    **dict.fromkeys(CATEGORY_COLUMNS, "string"),
}

TABLE_TYPES = {
    "payments": PAYMENT_TYPES,
    "payment_feed": {
        "delivery_id": "bigint",
        "received_at": "timestamp",
        **PAYMENT_TYPES,
    },
    "export_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "partner_records": {
        "record_id": "bigint",
        "file_name": "string",
        "record_no": "bigint",
        "record_text": "string",
    },
    "risk_labels": {"customer_id": "bigint", "is_high_risk": "int"},
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "body": "string",
    },
    "past_scores": {
        "score_id": "bigint",
        "run_name": "string",
        "customer_id": "bigint",
        "scored_at": "timestamp",
        "score": "double",
        "outcome": "int",
    },
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a folder."""
    if not data_dir:
        raise ValueError("A data folder is required.")
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def to_ddl(types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a platform table by name.

    The stored schema is validated rather than overridden, because Spark would read a missing Parquet column as nulls.
    """
    table = spark.read.parquet(require_path(spark, table_path(data_dir, name)))
    require_columns(table, TABLE_TYPES[name], f"Table {name}")
    return table.select(*TABLE_TYPES[name])


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and return the written table."""
    get_overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_table_once(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`save_table`, but reuse the existing table if a previous run finished writing it."""
    if is_complete(df.sparkSession, path):
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return save_table(df, path)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as fitted parameters. Uses Arrow to avoid a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(df: DataFrame, limit: int, error_message: str) -> list[Row]:
    """Collect all rows to the driver. Raises ValueError with ``error_message`` if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(error_message)
    return rows

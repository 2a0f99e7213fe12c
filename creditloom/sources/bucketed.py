"""Parquet folders bucketed by a join key, so that only the other side of the join is shuffled.

Spark tracks bucketing only in its catalog. Each folder stores its own schema and bucket spec, and is registered as an
external table only while it is being written or opened. Any later session can therefore read it without a metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import quoted
from creditloom.sources import files

_METADATA_FILE = "_buckets.json"


def save_bucketed(df: DataFrame, path: str, key: str) -> None:
    """Overwrite ``path`` with ``df`` bucketed by ``key``, using one bucket per shuffle partition."""
    spark = df.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = files.get_overwrite_writer(
        df.repartition(num_buckets, quoted(key)), path
    ).bucketBy(num_buckets, key)
    with _temp_catalog_table(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=files.qualify_path(spark, path))
    ddl = ", ".join(f"{quoted(name)} {data_type}" for name, data_type in df.dtypes)
    files.read_or_create_json(
        spark,
        f"{path}/{_METADATA_FILE}",
        lambda: {"columns": ddl, "key": key, "buckets": num_buckets},
    )


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`save_bucketed` has finished writing to ``path``."""
    return files.exists(spark, f"{path}/{_METADATA_FILE}")


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`save_bucketed`."""
    metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({metadata['columns']}) USING parquet "
            f"CLUSTERED BY ({quoted(metadata['key'])}) INTO {metadata['buckets']} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"creditloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

"""Restore CSV files, including their headers, from the rows of an archive table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from creditloom.sources.csv import MAX_RECORDS_PER_FILE
from creditloom.sources.files import get_overwrite_writer


def restore_files(
    archive: DataFrame,
    order_col: str,
    text_col: str,
    folder: str,
    records_per_part: int = MAX_RECORDS_PER_FILE,
) -> None:
    """Write records to files partitioned by ``file_name`` and sorted by ``order_col``, which is 1 for the header.

    Each file is written to ``file_name=<name>/part=0``. Large files are split into additional parts, each repeating the
    header, so that they can be written and read in parallel.
    """
    part = expr(f"greatest({order_col} - 2, 0) DIV {records_per_part}")
    records = archive.select("file_name", part.alias("part"), order_col, text_col)
    extra_parts = records.filter("part > 0").select("file_name", "part").distinct()
    records = records.unionByName(
        records.filter(col(order_col) == 1).drop("part").join(extra_parts, "file_name")
    )
    ordered = records.repartition("file_name", "part").sortWithinPartitions(
        "file_name", "part", order_col
    )
    get_overwrite_writer(ordered.drop(order_col), folder).partitionBy(
        "file_name", "part"
    ).text(folder)

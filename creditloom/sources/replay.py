"""Replay an append-only table, which may grow between runs, into an incremental job with exactly-once delivery.

A table grows by adding files. Each run records newly discovered files as an *arrival*, a manifest in the ``arrivals``
folder of the job's output. The job fails if a recorded file is modified or deleted, because its rows may already have
been processed and could be duplicated under another file name.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sized
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from creditloom.sources import files
from creditloom.sources.tables import TABLE_TYPES, read_table, table_path, to_ddl

DEFAULT_BATCHES = 3


class _Arrival(NamedTuple):
    """Manifest of one run's new files: size and modification time by path, and the target number of batches."""

    files: dict[str, list[int]]
    batches: int


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Read a table as a file stream with its declared schema, splitting new files into about ``batches`` micro-batches.

    A folder is streamed in place. A single-file table cannot grow, so it is split once into files under ``landing``.
    """
    table = read_table(spark, data_dir, name)
    source = table_path(data_dir, name)
    arrivals = _record_arrivals(spark, source, folder, batches)
    if not files.is_folder(spark, source):
        source = f"{folder}/landing"
        if not files.is_complete(spark, source):
            rows_per_file = max(1, math.ceil(table.count() / batches))
            files.get_overwrite_writer(table, source).option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(source)
    batch_size = files_per_batch(arrivals[-1].files if arrivals else (), batches)
    return (
        spark.readStream.schema(to_ddl(TABLE_TYPES[name]))
        .option("maxFilesPerTrigger", batch_size)
        .parquet(source)
    )


def replay_as_batches(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    batches: int = DEFAULT_BATCHES,
    is_merged: Callable[[str], bool] = lambda batch: False,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield (batch name, DataFrame) for each unmerged batch. A batch name identifies the same rows on every run.

    Each arrival is split into at least ``batches`` batches by assigning its files to groups round-robin. If there are
    too few files, each group is also hash-partitioned on its first column.
    """
    schema = read_table(spark, data_dir, name).schema
    for arrival_id, arrival in enumerate(
        _record_arrivals(spark, table_path(data_dir, name), folder, batches)
    ):
        num_groups = min(arrival.batches, len(arrival.files))
        num_buckets = math.ceil(arrival.batches / num_groups)
        for part in range(num_groups * num_buckets):
            batch, (group, bucket) = f"{name}-arrival-{arrival_id}-part-{part}", divmod(
                part, num_buckets
            )
            if not is_merged(batch):
                df = spark.read.schema(schema).parquet(
                    *sorted(arrival.files)[group::num_groups]
                )
                yield batch, df.filter(
                    pmod(xxhash64(df[0]), lit(num_buckets)) == bucket
                )


def files_per_batch(paths: Sized, batches: int) -> int:
    """Return the largest number of files per batch that still yields ``batches`` batches, with a minimum of 1."""
    return max(1, len(paths) // batches)


def _record_arrivals(
    spark: SparkSession, source: str, folder: str, batches: int
) -> list[_Arrival]:
    """Record any new files as an arrival and return all arrivals so far."""
    log_folder = f"{folder}/arrivals"
    new_files = files.list_file_stats(spark, source)
    entries = (
        entry
        for entry in files.list_names(spark, log_folder)
        if entry.endswith(".json")
    )
    arrivals = [
        _Arrival(**files.read_json(spark, f"{log_folder}/{entry}")) for entry in entries
    ]
    for arrival in arrivals:
        for path, recorded_stats in sorted(arrival.files.items()):
            if new_files.pop(path, None) != recorded_stats:
                raise ValueError(
                    f"{path} has changed or gone since {folder} took it in. Start a new output folder."
                )
    if new_files:
        arrivals.append(_Arrival(new_files, batches))
        files.read_or_create_json(
            spark, f"{log_folder}/{len(arrivals):09d}.json", arrivals[-1]._asdict
        )
    return arrivals

"""Utilities for storing intermediate results and controlling job parallelism.

All data is stored in the shared directory set by ``spark.checkpoint.dir``, so it survives executor loss.
"""

from __future__ import annotations

import math
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

MIN_ROWS_PER_TASK_SETTING = "spark.creditloom.minRowsPerTask"
DEFAULT_MIN_ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 5_000_000

_MAX_CONCURRENT_STEPS = 16
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="creditloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared directory."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{shared_folder(spark)}/creditloom/{job_name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared directory so that all downstream actions read the same rows."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute global aggregates in the same pass.

    Metrics are collected in the checkpoint write stage, where Spark counts each partition once even if tasks retry.
    """
    metric_cols = [expr.alias(name) for name, expr in aggregates.items()]
    observed_df = df.observe("measures", *metric_cols)
    checkpointed_df = checkpoint(observed_df)
    try:
        # Read metrics from the plan: an Observation blocks on a listener event, which may be dropped under load.
        metrics_row = (
            observed_df._jdf.queryExecution().observedMetrics().apply("measures")
        )
        return (
            checkpointed_df,
            pickle.loads(
                df.sparkSession._jvm.PythonSQLUtils.toPyRow(metrics_row)
            ).asDict(),
        )
    except (AttributeError, TypeError, Py4JError):
        # Fall back to a separate aggregation: these APIs are private, and Spark drops observations on empty plans.
        return checkpointed_df, checkpointed_df.agg(*metric_cols).first().asDict()


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, rows=count("*"))
    return checkpointed_df, metrics["rows"]


def compute_task_count(
    spark: SparkSession, row_count: int, max_rows: int = MAX_ROWS_PER_TASK
) -> int:
    """Return the task count for ``row_count`` rows: one per core, subject to the min and max rows per task."""
    min_rows = int(
        spark.conf.get(MIN_ROWS_PER_TASK_SETTING, str(DEFAULT_MIN_ROWS_PER_TASK))
    )
    target_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows)
    )
    return max(1, target_tasks, math.ceil(row_count / max_rows))


@contextmanager
def min_shuffle_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily raise the session's initial shuffle partition count to at least ``partitions``.

    Unlike a ``repartition`` on the grouping keys, this allows partial aggregation of hot keys before the shuffle.
    Requires adaptive query execution (AQE), which still coalesces small partitions.
    """
    previous_value = spark.conf.get(_INITIAL_PARTITIONS, None)
    if partitions <= int(
        previous_value or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        yield
        return
    spark.conf.set(_INITIAL_PARTITIONS, partitions)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_INITIAL_PARTITIONS)
        else:
            spark.conf.set(_INITIAL_PARTITIONS, previous_value)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent steps concurrently to reduce idle time between Spark jobs, and return their results in order."""
    steps = list(steps)
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]

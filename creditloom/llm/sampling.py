"""Size-limited sampling of labelled documents for training the quality models."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from creditloom.columns import column


class SampleLimits(NamedTuple):
    """Maximum row count and total text size in bytes of a training sample."""

    rows: int = 10_000
    text_bytes: int = 48 * 1024 * 1024


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[Column], Column],
    limits: SampleLimits,
    seed: int,
    id_column: str,
    text_column: str,
    label_column: str,
) -> tuple[pa.Array, np.ndarray]:
    """Return ``featurize(text)`` and the 0/1 label for a seeded sample of whole documents.

    The sample is independent of partitioning and row order. Rows without an id or a 0/1 label are skipped, and
    duplicate rows count once. Sampling uses only ids, hashes and sizes, so no text is shuffled, and features rather
    than text are collected to the driver.
    """
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    texts = texts.withColumn("draw", xxhash64(lit(seed), "id", "text"))
    doc_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).cast("double").alias("label"),
    )
    keys = ("draw", "id", "label")
    sampled = (
        texts.select(
            "id", "draw", coalesce(octet_length("text"), lit(0)).alias("bytes")
        )
        .filter(col("bytes") <= limits.text_bytes)
        .join(doc_labels.filter("label IN (0, 1)"), "id")
        .distinct()
        .orderBy(*keys)
        .limit(limits.rows)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy(*keys)))
        .filter(col("bytes") <= limits.text_bytes)
    )
    features = texts.join(broadcast(sampled), ["id", "draw"]).select(
        *keys, featurize(col("text")).alias("inputs")
    )
    sample = (
        features.distinct().toArrow().sort_by([(name, "ascending") for name in keys])
    )
    return sample["inputs"].combine_chunks(), sample["label"].to_numpy().astype(
        np.int64
    )

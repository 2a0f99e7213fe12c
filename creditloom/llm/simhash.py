"""Near-duplicate document detection with SimHash fingerprints.

Text is ASCII-lowercased and split on whitespace. Each n-gram of ``shingle`` words, including repeats, is joined with
spaces and hashed with XXH64; a shorter text forms a single shingle. A fingerprint bit is set if it is set in more than
half of the hashes. Documents are linked when their fingerprints are within Hamming distance ``max_distance``, and each
connected component is a group. Identical fingerprints are collapsed first, so exact duplicates add only one point to
the neighbor search.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, min_by, xxhash64

from creditloom.columns import column
from creditloom.llm.batches import Words, per_text, raw_bytes
from creditloom.llm.components import connected_components
from creditloom.llm.frames import KEY, ROW, join_results, document_key, unpack
from creditloom.llm.vantage_trees import MAX_SHARD_POINTS, spanning_links
from creditloom.operators.joins import lookup_join
from creditloom.workspace import checkpoint, checkpoint_with_metrics

SHINGLE = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


class NearDuplicates:
    """Finds groups of near-duplicates in ``docs``. The constructor scans the text once and never shuffles it.

    Null and empty texts have fingerprint zero and are matched like any other text. Texts are never truncated, and
    duplicate rows belong to the same group. Null ids sort last, so a group's id is null only if all of its ids are.
    Empty input produces empty output. Other columns do not affect grouping, regardless of their names.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle: int = SHINGLE,
        max_distance: int = MAX_DISTANCE,
        max_shard_points: int = MAX_SHARD_POINTS,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if shingle < 1 or not 0 <= max_distance <= 64:
            raise ValueError(
                "A shingle needs at least one word, and the distance must be from 0 to 64 bits."
            )
        self._docs = docs
        self._id = id_column
        self._key = document_key(id_column, text_column)
        fingerprint = simhash(column(text_column), shingle)
        hashed = checkpoint(
            docs.select(self._key.alias(KEY), fingerprint.alias("fingerprint"))
        )
        points = checkpoint(
            hashed.groupBy("fingerprint").agg(
                F.min(KEY).alias("first"), count("*").alias("copies")
            )
        )
        roots = connected_components(
            spanning_links(points, max_distance, max_shard_points)
        )
        matched = checkpoint(
            points.join(
                roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
            )
            .filter("copies > 1 OR root IS NOT NULL")
            .withColumn("root", coalesce("root", "fingerprint"))
        )
        groups = matched.groupBy("root").agg(
            F.min("first").alias("keeper"),
            F.sum("copies").alias("members"),
            count("*").alias("points"),
        )
        matched = lookup_join(matched, groups, ["root"], "points").select(
            "fingerprint", "keeper", "members", "copies"
        )
        self._members = lookup_join(hashed, matched, ["fingerprint"], "copies")

    def groups(self) -> DataFrame:
        """Return each row's id, ``fingerprint``, ``component_id`` (smallest id in its group) and ``component_size``."""
        return self._members.select(
            col(KEY)["id"].alias(self._id),
            "fingerprint",
            coalesce("keeper", KEY)["id"].alias("component_id"),
            coalesce("members", lit(1)).alias("component_size"),
        )

    def deduplicated(self) -> DataFrame:
        """Return exactly one row per group, keeping the smallest id and breaking ties by content hash."""
        keep_count = count_if(col(KEY) == col("keeper")).alias("kept")
        keep_counts = (
            self._members.filter("members > 1")
            .groupBy(KEY)
            .agg(keep_count)
            .filter("kept != 1")
        )
        keep_counts, metrics = checkpoint_with_metrics(
            keep_counts, repeated=count_if(col("kept") > 1)
        )
        joined = join_results(self._docs, self._key, keep_counts)
        deduped = joined.filter("kept IS NULL").select(ROW)
        if metrics["repeated"]:
            min_hash_row = min_by(ROW, xxhash64(col(ROW).cast("string"))).alias(ROW)
            deduped = deduped.union(
                joined.filter("kept > 1").groupBy(KEY).agg(min_hash_row).select(ROW)
            )
        return unpack(deduped)


def simhash(text: Column, shingle: int = SHINGLE) -> Column:
    """Return the SimHash fingerprint of a text column as a signed 64-bit integer."""
    return per_text(partial(fingerprints, shingle=shingle), text, "bigint")


def fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    """Compute each text's fingerprint, counting set bits with one histogram per byte position of the hashes."""
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    text_indices = words.text_numbers()
    starts = np.append(
        words.window_starts(shingle),
        words.offsets[:-1][(word_counts > 0) & (word_counts < shingle)],
    )
    parent_indices = text_indices[starts]
    data, offsets = raw_bytes(pc.binary_replace_slice(words.values, 0, 0, " "))
    ends = offsets[starts + np.minimum(word_counts, shingle)[parent_indices]]
    shingles = map(
        data.tobytes().__getitem__, map(slice, (offsets[starts] + 1).data, ends.data)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )
    thresholds = np.bincount(parent_indices, minlength=len(texts))[:, None] / 2
    bin_offsets = parent_indices * 256
    majority_bits = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        > thresholds
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(np.hstack(majority_bits), axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )

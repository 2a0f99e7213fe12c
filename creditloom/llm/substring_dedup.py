"""Cross-document substring deduplication by iterative window doubling.

A window can only be a duplicate if both of its halves are. The first level counts every short window. Only those found
in more than one document are extended to twice the length, until the full length is reached or no candidates remain.

Documents are hash-partitioned once into *blocks* of bounded size. At each level, a block shuffles its distinct
candidate hashes to *buckets*, as one array per bucket, and receives the duplicated hashes back. Positions are never
shuffled, and a passage shared by millions of documents costs one entry per block, which avoids bucket skew. The number
of buckets equals the number of blocks, so the arrays shrink as the corpus grows: from about 10 TB, each window costs
one shuffle row.

Intermediate levels shuffle 32-bit hashes, where a collision only retains a candidate for one extra level. The last
level shuffles 64-bit hashes and derives the bucket from additional bits, for a false positive rate of about one in
10^13 candidates.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from creditloom.columns import column
from creditloom.llm.batches import (
    Words,
    combine_hashes,
    encode,
    hash_strings,
    sizes_to_offsets,
    to_large_strings,
    window_hashes,
)
from creditloom.llm.frames import ROW, field, pack, unpack
from creditloom.llm.spans import SPANS, cut_spans

WINDOW = 50
BLOCK_BYTES = 8 * 1024 * 1024

_BLOCKS_PER_TASK = 32
_LAST_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    first_length: int = 16,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller integer id.

    Adds ``n_words`` (the word count before removal) and ``removed_spans``. Words are compared exactly, and windows are
    matched against the original input. First-level windows have at most ``first_length`` words; the default window
    lengths are 13, 25 and 50.

    Null and empty texts have no words and are left unchanged. Texts are searched in full, regardless of length. Repeats
    within a document are preserved, and rows that share an id, such as duplicate rows, are not deduplicated against
    each other. Null ids sort last. Empty input produces empty output. Output columns overwrite input columns of the
    same name.
    """
    if window < 1 or first_length < 3:
        raise ValueError(
            "A window needs at least one word, and the first level at least three."
        )
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(octet_length(column(text_column)))).first()[0] or 0
    num_blocks = max(
        math.ceil(text_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    num_tasks = min(
        num_blocks,
        max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            num_blocks // _BLOCKS_PER_TASK,
        ),
    )
    block_id = pmod(
        xxhash64(column(id_column), column(text_column)), lit(num_blocks)
    ).cast("int")
    blocks = pack(
        docs, id=column(id_column).cast("long"), block=block_id
    ).repartitionById(num_tasks, "block")

    lengths = [window]
    while lengths[0] > first_length:
        lengths.insert(0, (lengths[0] + 1) // 2)
    matches = None
    for length in lengths:
        matcher = _WindowMatcher(
            length, length == window, num_blocks, num_tasks, text_column
        )
        matches = matcher.find_repeated(blocks, matches)

    schema = StructType(
        [blocks.schema[ROW], *StructType.fromDDL(f"n_words bigint, spans {SPANS}")]
    )
    marked = (
        blocks.groupBy("block")
        .cogroup(matches)
        .applyInArrow(lambda rows, dups: matcher.mark(rows, dups), schema)
    )
    deduped_text = cut_spans(field(text_column), col("spans"))
    return unpack(
        marked,
        {
            text_column: deduped_text,
            "n_words": col("n_words"),
            "removed_spans": col("spans"),
        },
    )


class _Windows(NamedTuple):
    """Parallel arrays holding the start word index, hash, bucket and document id of each window in a block."""

    starts: np.ndarray
    hashes: np.ndarray
    buckets: np.ndarray
    ids: np.ndarray


class _WindowMatcher(NamedTuple):
    """Per-block and per-bucket steps for finding duplicate windows of a given length."""

    length: int
    is_last: bool
    buckets: int
    tasks: int
    text_column: str

    def find_repeated(
        self, blocks: DataFrame, prev_matches: GroupedData | None
    ) -> GroupedData:
        """Return the hashes of duplicate windows, grouped by block.

        If ``prev_matches`` is given, only windows whose halves both matched at the previous level are considered.
        """
        match_schema = f"block int, hashes array<{'bigint' if self.is_last else 'int'}>"
        candidate_schema = f"bucket int, {match_schema}" + (
            ", ids array<bigint>" if self.is_last else ""
        )
        by_block = blocks.groupBy("block")
        if prev_matches is None:
            candidates = by_block.applyInArrow(
                lambda rows: self.offer(rows, None), candidate_schema
            )
        else:
            candidates = by_block.cogroup(prev_matches).applyInArrow(
                lambda rows, dups: self.offer(rows, dups), candidate_schema
            )
        by_bucket = candidates.repartitionById(self.tasks, "bucket").groupBy("bucket")
        matches = by_bucket.applyInArrow(lambda rows: self.answer(rows), match_schema)
        return matches.repartitionById(self.tasks, "block").groupBy("block")

    def offer(self, block: pa.Table, prev_matches: pa.Table | None) -> pa.Table:
        """Emit the block's distinct candidate hashes as one row per bucket.

        The last level includes the smallest document id for each hash. Earlier levels instead emit a hash twice if it
        occurs under more than one id in the block.
        """
        windows = self._windows(block, self._words(block), prev_matches)
        order, run_starts = _sorted_runs(windows.hashes)
        min_ids = np.minimum.reduceat(windows.ids[order], run_starts)
        indices = np.arange(len(run_starts))
        if not self.is_last:
            indices = np.repeat(
                indices,
                1 + (min_ids < np.maximum.reduceat(windows.ids[order], run_starts)),
            )
        hashes = windows.hashes[order[run_starts]]
        buckets = windows.buckets[order[run_starts]]
        bucket_order, bucket_starts = _sorted_runs(buckets[indices], "stable")
        indices, offsets = indices[bucket_order], np.append(bucket_starts, len(indices))
        columns = {
            "bucket": buckets[indices[bucket_starts]].astype(np.int32),
            "block": np.resize(block["block"].to_numpy(), len(bucket_starts)),
            "hashes": _to_list_array(
                offsets, hashes[indices].astype(np.int64 if self.is_last else np.int32)
            ),
        }
        return pa.table(
            columns | {"ids": _to_list_array(offsets, min_ids[indices])}
            if self.is_last
            else columns
        )

    def answer(self, candidates: pa.Table) -> pa.Table:
        """Return each block's hashes that are duplicated in this bucket.

        At the last level, a hash matches only if it also occurs under a smaller document id.
        """
        hashes = pc.list_flatten(candidates["hashes"]).to_numpy()
        if self.is_last:
            is_match = _has_smaller_id(
                hashes, pc.list_flatten(candidates["ids"]).to_numpy()
            )
        else:
            sorted_hashes = np.sort(hashes)
            is_match = _is_in(
                hashes,
                pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
            )
        offsets = sizes_to_offsets(is_match)[
            sizes_to_offsets(pc.list_value_length(candidates["hashes"]).to_numpy())
        ]
        matches = pa.table(
            {
                "block": candidates["block"],
                "hashes": _to_list_array(offsets, hashes[is_match]),
            }
        )
        return matches.filter(np.diff(offsets) > 0)

    def mark(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        """Annotate the block's rows with the word spans that also occur under a smaller id in any block."""
        words = self._words(block)
        windows = self._windows(block, words)
        in_other_block = _is_in(windows.hashes, pc.list_flatten(matches["hashes"]))
        starts = windows.starts[
            in_other_block | _has_smaller_id(windows.hashes, windows.ids)
        ]
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        is_span_start = (np.diff(text_indices, prepend=-1) > 0) | (
            np.diff(starts, prepend=0) > self.length
        )
        is_span_end = np.roll(is_span_start, -1)
        starts = (starts - words.offsets[text_indices]).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [starts[is_span_start], starts[is_span_end] + self.length], ["start", "end"]
        )
        spans = _to_list_array(
            np.searchsorted(text_indices[is_span_start], np.arange(len(block) + 1)),
            spans,
        )
        return pa.table(
            {ROW: block[ROW], "n_words": np.diff(words.offsets), "spans": spans}
        )

    def _words(self, block: pa.Table) -> Words:
        return Words.of(
            to_large_strings(pc.struct_field(block[ROW], [self.text_column]))
        )

    def _windows(
        self, block: pa.Table, words: Words, prev_matches: pa.Table | None = None
    ) -> _Windows:
        codes, vocab = encode(words.values)
        half_hashes = window_hashes(hash_strings(vocab)[codes], (self.length + 1) // 2)
        shift = self.length // 2
        starts = words.window_starts(self.length)
        if prev_matches is not None:
            is_match = _is_in(
                half_hashes.astype(np.int32), pc.list_flatten(prev_matches["hashes"])
            )
            starts = starts[is_match[starts] & is_match[starts + shift]]
        left = half_hashes[starts]
        right = half_hashes[starts + shift]
        buckets = (combine_hashes(right, left) % np.uint64(self.buckets)).astype(
            np.min_scalar_type(self.buckets)
        )
        ids = np.repeat(
            pc.fill_null(block["id"], _LAST_ID).to_numpy(),
            np.diff(np.searchsorted(starts, words.offsets)),
        )
        return _Windows(
            starts, combine_hashes(left, right).view(np.int64), buckets, ids
        )


def _sorted_runs(
    values: np.ndarray, kind: str | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``values`` and the start of each run of equal values in sorted order."""
    order = np.argsort(values, kind=kind)
    sorted_values = values[order]
    return order, np.flatnonzero(
        np.append(len(values) > 0, sorted_values[1:] != sorted_values[:-1])
    )


def _has_smaller_id(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that also occur under a smaller id."""
    order, run_starts = _sorted_runs(hashes)
    ids, mask = ids[order], np.empty(len(order), bool)
    mask[order] = (
        np.repeat(
            np.minimum.reduceat(ids, run_starts), np.diff(run_starts, append=len(order))
        )
        < ids
    )
    return mask


def _is_in(values: np.ndarray, value_set: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.is_in(pa.array(values), value_set).to_numpy(zero_copy_only=False)


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

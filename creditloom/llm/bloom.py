"""A blocked Bloom filter: all the bits of a key lie in one 64-byte block, so a probe reads a single cache line."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    expr,
    flatten,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
    zip_with,
)

from creditloom.llm.batches import sizes_to_offsets

BITS_PER_KEY = 16
MAX_BYTES = 64 * 1024 * 1024

_WORDS = 8
_BLOCK_BYTES = 8 * _WORDS


class BlockedBloomFilter(NamedTuple):
    """Blocks of eight 64-bit words. One hash of a key selects its block, and another sets one bit in each word."""

    blocks: np.ndarray

    @classmethod
    def build(
        cls,
        keys: DataFrame,
        bits_per_key: int = BITS_PER_KEY,
        max_bytes: int = MAX_BYTES,
    ) -> BlockedBloomFilter:
        """Build a filter from a single-column DataFrame using a Spark aggregation.

        The false positive rate is about 0.1% at 16 bits per key. The size is capped at ``max_bytes``; keys beyond that
        capacity raise the false positive rate but never cause false negatives.
        """
        n_blocks = max(
            1,
            min(
                math.ceil(keys.count() * bits_per_key / 8 / _BLOCK_BYTES),
                max_bytes // _BLOCK_BYTES,
            ),
        )
        block_hash, bit_hash = _hashes(keys[0])
        word_aggs = (
            expr(f"bit_or(shiftleft(1L, int(shiftright(bits, {6 * i}) & 63)))")
            for i in range(_WORDS)
        )
        hashed = keys.select(
            pmod(block_hash, lit(n_blocks)).alias("block"), bit_hash.alias("bits")
        )
        block_indices, *words = (
            hashed.groupBy("block").agg(*word_aggs).toArrow().columns
        )
        blocks = np.zeros((n_blocks, _WORDS), np.int64)
        blocks[block_indices.to_numpy()] = np.column_stack(
            [word.to_numpy() for word in words]
        )
        return cls(blocks)

    def possible_members(self, keys: Column) -> Column:
        """Filter an array column to the keys that may be in the set. Only their hashes leave the JVM."""
        blocks = self.blocks

        def probe(hashes: pa.Array) -> pa.Array:
            block_hash, bit_hash = hashes.flatten().to_numpy().reshape(-1, 2).T
            bit_positions = (bit_hash[:, None] >> (6 * np.arange(_WORDS))) & 63
            present = ((blocks[block_hash % len(blocks)] >> bit_positions) & 1).all(
                axis=1
            )
            offsets = sizes_to_offsets(pc.list_value_length(hashes).to_numpy() // 2)
            return pa.ListArray.from_arrays(offsets.astype(np.int32), present)

        hashes = flatten(transform(keys, lambda key: array(*_hashes(key))))
        # Mark the UDF nondeterministic so Spark does not inline it and the key expression into every downstream filter.
        matches = arrow_udf(probe, "array<boolean>").asNondeterministic()(hashes)
        return array_compact(
            zip_with(keys, matches, lambda key, is_match: when(is_match, key))
        )


def _hashes(key: Column) -> tuple[Column, Column]:
    return xxhash64(key), xxhash64(lit(1), key)

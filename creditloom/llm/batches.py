"""Vectorised tokenisation and hashing of text batches within a task, using flat Arrow and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use about 30 times as much memory as the input text.
CHUNK_BYTES = 512 * 1024

# Two odd multipliers from the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    """Texts tokenised on ASCII whitespace. The words of text i are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        tokens = pc.ascii_split_whitespace(texts)
        values = tokens.flatten()
        is_word = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(is_word), sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a single text."""
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        return np.flatnonzero(text_ends - np.arange(len(text_ends)) >= length)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, with the total size as the last element."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_large_strings(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Convert texts to the contiguous ``large_string`` array the batch functions expect. Nulls become empty strings."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of a ``large_string`` array and each string's byte offset."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values and return the indices and the dictionary."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    mixed = first * _SPREAD
    mixed += second
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes by combining its two halves, which overlap if ``length`` is odd."""
    if length == 1:
        return hashes
    halves = window_hashes(hashes, (length + 1) // 2)
    shift = length // 2
    return combine_hashes(halves[:-shift], halves[shift:])


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of consecutive texts totalling at most ``max_bytes``. An oversized text forms its own chunk."""
    offsets, start = raw_bytes(texts)[1], 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield texts[start:stop]
        start = stop


def per_text(
    compute: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``compute`` as an Arrow UDF.

    ``compute`` receives a chunk of texts, with nulls replaced by empty strings, and returns one value per text.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(chunk) for chunk in chunk_texts(to_large_strings(texts))]
        )

    return arrow_udf(process_batch, result_type)(text)

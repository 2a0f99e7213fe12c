"""Detect and remove benchmark contamination in training documents using only Spark SQL functions.

Text is tokenized into words: A-Z is lowercased, and non-alphanumeric ASCII characters are separators.
The hashes of all benchmark n-grams are broadcast, so the corpus is scanned without a shuffle. Only n-grams with a
matching hash become candidates, which are then verified by exact comparison.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    least,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    xxhash64,
)

from creditloom.columns import column
from creditloom.llm.frames import KEY, join_results, document_key, field, unpack
from creditloom.llm.spans import SPANS, cut_spans, lower_ascii, merge_spans, split_words
from creditloom.operators.joins import broadcast_if_small
from creditloom.workspace import checkpoint_with_metrics

SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
WINDOW = 10

# Spark's broadcast hash table uses up to 64 bytes per entry.
MAX_BROADCAST_HASHES = 4_000_000


class Decontaminator:
    """Detect n-gram overlap between documents and a benchmark table with ``item_id`` and ``text`` columns.

    An n-gram is ``window`` consecutive words of an item, or the entire item if it is shorter. Each broadcast holds at
    most ``max_broadcast_hashes`` hashes; a larger benchmark is split into several, each requiring its own corpus scan.

    Null and empty texts have no words and never match. Texts are never truncated. Each row is evaluated on its own
    text, even if it is a duplicate or its id is null or not unique. An item with a null id matches but is omitted from
    ``item_ids``, and a duplicate item is listed once. An empty benchmark flags no documents, and empty input returns
    no rows. Result columns overwrite input columns of the same name.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        window: int = WINDOW,
        max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if window < 1:
            raise ValueError("A window needs at least one word.")
        self._key = document_key(id_column, text_column)
        self._text = text_column
        self._windows, metrics = checkpoint_with_metrics(
            _item_windows(benchmark, window),
            windows=count("*"),
            lengths=collect_set("length"),
        )
        self._lengths = sorted(metrics["lengths"]) or [window]
        self._broadcasts = max(1, math.ceil(metrics["windows"] / max_broadcast_hashes))

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add ``hit_spans`` (word spans covered by benchmark n-grams) and ``item_ids`` (sorted as strings)."""
        result_columns = {
            "hit_spans": coalesce("spans", array().cast(SPANS)),
            "item_ids": coalesce("item_ids", array().cast("array<string>")),
        }
        return unpack(self._with_hits(docs), result_columns)

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Return only the documents that contain no benchmark n-gram."""
        return unpack(self._with_hits(docs).filter(col("spans").isNull()))

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Return all documents with matched spans removed. Matches are computed on the original text only."""
        return unpack(
            self._with_hits(docs),
            {self._text: cut_spans(field(self._text), col("spans"), SEPARATORS)},
        )

    def _with_hits(self, docs: DataFrame) -> DataFrame:
        verified = self._candidates(docs).join(
            broadcast_if_small(self._windows.select("ngram", "item_ids")), "ngram"
        )
        hits = verified.groupBy(KEY).agg(
            collect_set(struct("start", "end")).alias("spans"),
            collect_set("item_ids").alias("item_ids"),
        )
        item_ids = sort_array(array_distinct(flatten("item_ids")))
        return join_results(
            docs,
            self._key,
            hits.withColumns(
                {"spans": merge_spans(col("spans")), "item_ids": item_ids}
            ),
        )

    def _candidates(self, docs: DataFrame) -> DataFrame:
        """Return document n-grams matching a benchmark hash. The rest are filtered out within whole-stage codegen."""
        positions = _explode_word_positions(
            docs.select(self._key.alias(KEY), _words(column(self._text)).alias("words"))
        )
        lengths = (
            explode(lit(self._lengths))
            if len(self._lengths) > 1
            else lit(self._lengths[0])
        )
        windows = (
            positions.withColumn("length", lengths)
            .filter("start + length <= size(words)")
            .withColumn("hash", _window_hash(max(self._lengths)))
        )
        candidates = reduce(
            DataFrame.union,
            (
                windows.join(broadcast(hashes), "hash", "semi")
                for hashes in self._hash_sets()
            ),
        )
        return candidates.select(
            KEY,
            "start",
            expr("start + length").alias("end"),
            _window_text().alias("ngram"),
        )

    def _hash_sets(self) -> list[DataFrame]:
        """Split hashes into one bucket per broadcast. One bucket skips the filter, which Spark would run per n-gram."""
        hashes = self._windows.select("hash")
        bucket = pmod("hash", lit(self._broadcasts))
        if self._broadcasts == 1:
            return [hashes]
        return [
            hashes.filter(bucket == bucket_id) for bucket_id in range(self._broadcasts)
        ]


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct benchmark n-grams with their length, hash and the ids of the items containing them."""
    items = benchmark.select(
        col("item_id").cast("string"), _words(col("text")).alias("words")
    )
    return (
        _explode_word_positions(items)
        .withColumn("length", least(size("words"), lit(window)))
        .filter("start + length <= size(words)")
        .groupBy(
            _window_text().alias("ngram"), "length", _window_hash(window).alias("hash")
        )
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _words(text: Column) -> Column:
    return split_words(lower_ascii(text), SEPARATORS)


def _explode_word_positions(df: DataFrame) -> DataFrame:
    """Return one row per word, with a null ``start`` if there are none. An inner explode would tokenize twice."""
    return df.select("*", posexplode_outer("words").alias("start", "word")).drop("word")


def _window_hash(max_length: int) -> Column:
    """Hash an n-gram without materializing it. xxhash64 skips nulls, so ``max_length`` does not affect the hash."""
    return xxhash64(
        *(
            expr(f"IF({i} < length, get(words, start + {i}), NULL)")
            for i in range(max_length)
        )
    )


def _window_text() -> Column:
    """Build the n-gram text. A lambda would break whole-stage codegen and copy the word array for every n-gram."""
    return expr("array_join(slice(words, start + 1, length), ' ')")

"""Quality filtering on text statistics, using two fixed rules followed by gradient-boosted trees.

Monotonic constraints ensure that more symbols, uppercase letters, digits or repetition never raise a document's score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from creditloom.columns import column
from creditloom.llm.batches import Words, encode, per_text, raw_bytes, segment_sums
from creditloom.llm.boosting import BoostingParams, FlatTrees, fit_trees
from creditloom.llm.nbsvm import sigmoid
from creditloom.llm.sampling import SampleLimits, labelled_sample

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Byte values counted within words for each statistic. Every UTF-8 code point has exactly one byte outside 0x80-0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes([*range(0x80), *range(0xC0, 0x100)]),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
}
STATISTICS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")


class Feature(NamedTuple):
    """The ratio ``statistic / per`` and its monotonic constraint: 1 increasing, -1 decreasing, 0 unconstrained."""

    statistic: str
    per: str
    direction: int


FEATURES = (
    Feature("n_symbols", "word_chars", -1),
    Feature("n_capitals", "word_chars", -1),
    Feature("n_digits", "word_chars", -1),
    Feature("n_exclamations", "n_words", -1),
    Feature("n_repeat_words", "n_words", -1),
    Feature("n_dup_lines", "n_lines", -1),
    Feature("n_stops", "n_words", 0),
    Feature("word_chars", "n_words", 0),
    Feature("n_words", "n_lines", 0),
)


class QualityRules(NamedTuple):
    """Accepts or rejects each document based on statistics of its full, untruncated text.

    Null and empty texts have all-zero statistics and fail the fixed rules. Identical texts get identical results, and
    all rows are returned, including duplicates. Empty input produces empty output. Trees trained without negative
    examples reject nothing, and trees trained only on negatives reject everything. Output columns overwrite input
    columns of the same name.
    """

    trees: FlatTrees
    features: tuple[Feature, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        features: tuple[Feature, ...] = FEATURES,
        boosting_params: BoostingParams = BoostingParams(),
        seed: int = 42,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityRules:
        """Train on a sample of the documents labelled 1 (good) or 0 (bad) in ``labels``, capped by ``limits``."""
        stats, y = labelled_sample(
            docs,
            labels,
            statistics_of,
            limits,
            seed,
            id_column,
            text_column,
            label_column,
        )
        monotone_constraints = [feature.direction for feature in features]
        return cls(
            fit_trees(
                _feature_matrix(stats, features),
                y,
                monotone_constraints,
                boosting_params,
            ),
            features,
        )

    def judge(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        min_words: int = MIN_WORDS,
        max_repeat_percent: int = MAX_REPEAT_PERCENT,
        text_column: str = "text",
    ) -> DataFrame:
        """Add the statistics columns, the model ``score``, ``base_failed`` and ``kept``. Requires no shuffle.

        A document fails the fixed rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent``
        percent of its words are in repeated windows. ``kept`` is true if it passes and scores at least ``threshold``.
        """
        trees, features = self

        def score_batch(texts: pa.Array) -> pa.StructArray:
            batch_stats = measure(texts)
            scores = sigmoid(trees.margins(_feature_matrix(batch_stats, features)))
            return pa.StructArray.from_arrays(
                [*batch_stats.flatten(), scores], [*STATISTICS, "score"]
            )

        stats = per_text(
            score_batch, column(text_column), f"{_statistics_type()}, score double"
        )
        failed = (stats.n_words < min_words) | (
            100 * stats.n_repeat_words > max_repeat_percent * stats.n_words
        )
        output_columns = {name: stats[name] for name in (*STATISTICS, "score")}
        return docs.withColumns(
            output_columns
            | {"base_failed": failed, "kept": ~failed & (stats.score >= threshold)}
        )


def statistics_of(text: Column) -> Column:
    """Return a struct column of the statistics computed by :func:`measure`."""
    return per_text(measure, text, _statistics_type())


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute exact counts of whitespace-separated words, their characters and repetition for each text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any three-word window that occurs more than once in the text.
    """
    words = Words.of(texts)
    codes, vocab = encode(words.values)
    data, offsets = raw_bytes(vocab)
    char_counts = (
        segment_sums(np.isin(data, list(byte_values)), offsets)
        for byte_values in _COUNTED_BYTES.values()
    )
    counts = [
        np.diff(words.offsets),
        *(segment_sums(per_word[codes], words.offsets) for per_word in char_counts),
        *_count_lines(texts),
        segment_sums(_in_repeated_window(words, codes), words.offsets),
    ]
    return pa.StructArray.from_arrays(counts, STATISTICS)


def _statistics_type() -> str:
    return ", ".join(f"{name} bigint" for name in STATISTICS)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    codes, distinct_lines = encode(lines.flatten())
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(distinct_lines)).to_numpy() > 0
    )[codes]
    text_indices = pc.list_parent_indices(lines).to_numpy()[has_word]
    line_keys = np.sort(text_indices * len(distinct_lines) + codes[has_word])
    dup_text_indices = line_keys[np.diff(line_keys, prepend=-1) == 0] // len(
        distinct_lines
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        dup_text_indices, minlength=len(texts)
    )


def _in_repeated_window(words: Words, codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within the same text.

    Windows are grouped by text, then the groups are refined one word at a time, dropping singletons at each step.
    """
    starts = words.window_starts(REPEAT_WINDOW)
    group_ids = words.text_numbers()[starts]
    for shift in range(REPEAT_WINDOW):
        group_ids = encode(
            pa.array(group_ids.astype(np.int64) * len(codes) + codes[starts + shift])
        )[0]
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    covered = np.zeros(len(codes), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered


def _feature_matrix(stats: pa.StructArray, features: tuple[Feature, ...]) -> np.ndarray:
    counts = dict(zip(STATISTICS, (values.to_numpy() for values in stats.flatten())))
    return np.column_stack(
        [
            counts[feature.statistic] / np.maximum(counts[feature.per], 1)
            for feature in features
        ]
    )

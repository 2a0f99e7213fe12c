"""Document quality scoring with a naive Bayes SVM (NBSVM).

The binary features are 1- and 2-grams of lowercased words and 1- to 3-grams of word shapes. A word shape encodes which
character classes the word contains and whether it repeats the previous word. Shapes generalize to unseen vocabulary.
"""

from __future__ import annotations

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from creditloom.columns import column
from creditloom.llm.batches import (
    Words,
    combine_hashes,
    encode,
    hash_strings,
    per_text,
    raw_bytes,
    window_hashes,
)
from creditloom.llm.nbsvm import (
    FEATURES,
    SHAPE_FEATURES,
    WORD_FEATURES,
    CalibratedModel,
    fit_calibrated,
)
from creditloom.llm.sampling import SampleLimits, labelled_sample

THRESHOLD = 0.7

_WORD_GRAMS = (1, 2)
_SHAPE_GRAMS = (1, 2, 3)

# One bit each for lowercase, uppercase, digits and every punctuation mark. All other bytes are treated as lowercase.
_CLASS_BITS = np.ones(256, np.uint64)
for _bit, _members in enumerate(
    [string.ascii_uppercase, string.digits, *string.punctuation], start=1
):
    _CLASS_BITS[list(_members.encode())] = 1 << _bit


class QualityClassifier(NamedTuple):
    """Predicts the probability that a document is high quality, based only on its text.

    Null and empty texts have no features and all get the same score. Texts are never truncated, identical texts get
    identical scores, and duplicate rows are preserved. Empty input produces empty output. A model trained without
    negative examples always scores 1, and one trained only on negatives always scores 0. Output columns overwrite
    input columns of the same name.
    """

    model: CalibratedModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        c: float = 1.0,
        seed: int = 42,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityClassifier:
        """Train on a sample of the documents labelled 1 (good) or 0 (bad) in ``labels``, capped by ``limits``."""
        featurize = partial(per_text, ngram_indicators, result_type="array<int>")
        features, y = labelled_sample(
            docs, labels, featurize, limits, seed, id_column, text_column, label_column
        )
        return cls(fit_calibrated(_rows(features), y, c, seed))

    def probability(self, text: Column) -> Column:
        """Score a text column from 0 to 1. The model has a fixed size of 9 MB, and scoring requires no shuffle."""
        model = self.model
        return per_text(
            lambda texts: pa.array(model.probabilities(_rows(ngram_indicators(texts)))),
            text,
            "double",
        )

    def score(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_column: str = "text"
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` columns. The prediction is 1 if ``score >= threshold``, otherwise 0."""
        score = self.probability(column(text_column))
        return docs.withColumns(
            {"score": score, "predicted": (score >= threshold).cast("int")}
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_column: str = "text"
    ) -> DataFrame:
        """Return the documents that score at least ``threshold``."""
        return docs.filter(self.probability(column(text_column)) >= threshold)


def ngram_indicators(texts: pa.Array) -> pa.ListArray:
    """Return the sorted, distinct feature indices of each text's hashed n-grams."""
    words = Words.of(texts)
    text_indices, (codes, vocab) = words.text_numbers(), encode(words.values)
    data, offsets = raw_bytes(vocab)
    class_masks = np.bitwise_or.reduceat(_CLASS_BITS[data], offsets[:-1])[codes]
    is_repeat = (np.diff(codes, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    feature_groups = (
        (hash_strings(pc.ascii_lower(vocab))[codes], _WORD_GRAMS, 0, WORD_FEATURES),
        (
            combine_hashes(class_masks, is_repeat.astype(np.uint64)),
            _SHAPE_GRAMS,
            WORD_FEATURES,
            SHAPE_FEATURES,
        ),
    )
    flat_indices = []
    for hashes, ngram_lengths, feature_offset, num_features in feature_groups:
        for length in ngram_lengths:
            starts = words.window_starts(length)
            feature_indices = window_hashes(hashes, length)[starts].view(np.int64) & (
                num_features - 1
            )
            flat_indices.append(
                text_indices[starts] * FEATURES + feature_offset + feature_indices
            )
    flat_indices = np.sort(np.concatenate(flat_indices))
    flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
    text_offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * FEATURES)
    return pa.ListArray.from_arrays(
        text_offsets.astype(np.int32), (flat_indices % FEATURES).astype(np.int32)
    )


def _rows(list_array: pa.ListArray) -> list[np.ndarray]:
    return (
        np.split(list_array.values.to_numpy(), list_array.offsets.to_numpy())[1:-1]
        if len(list_array)
        else []
    )

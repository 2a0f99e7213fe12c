"""Tests for the quality classifier, the quality rules and the sampling of their training data."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit

from creditloom.llm import nbsvm
from creditloom.llm.batches import chunk_texts, to_large_strings
from creditloom.llm.boosting import BoostingParams, fit_trees
from creditloom.llm.quality_classifier import QualityClassifier, ngram_indicators
from creditloom.llm.quality_rules import QualityRules, measure
from creditloom.llm.sampling import SampleLimits, labelled_sample
from tests.helpers import physical_plan
from tests.llm.corpus import (
    assert_passes_through,
    row_multiset,
    labelled_documents,
    edge_case_documents,
    prose,
    split_words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
EXACT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
TEXTS = st.lists(st.text("ab é#\n\r", max_size=40), min_size=1, max_size=6)


def brute_force_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture
def labelled(documents, table):
    """400 documents, labels for the first 200 (plus duplicate, null and unmatched rows), and the held-out labels."""
    docs, labels = labelled_documents(400)
    return (
        documents(docs),
        table(
            LABEL_SCHEMA, [*labels[:200], labels[0], (None, 0), (201, None), (9999, 0)]
        ),
        labels[200:],
    )


def test_classifier_is_accurate_on_held_out_documents(labelled):
    docs_df, labels_df, held_out = labelled
    classifier = QualityClassifier.fit(docs_df, labels_df)
    scored_df = classifier.score(docs_df.filter("doc_id >= 200"))
    assert len(
        set(row_multiset(scored_df, "doc_id", "predicted")) & set(held_out)
    ) >= 0.98 * len(held_out)
    assert row_multiset(classifier.keep_good(scored_df), "doc_id") == row_multiset(
        scored_df.filter("score >= 0.7"), "doc_id"
    )
    assert physical_plan(scored_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(scored_df)
    retrained = QualityClassifier.fit(
        docs_df.union(docs_df).repartition(5), labels_df.repartition(3)
    )
    assert row_multiset(retrained.score(docs_df), "doc_id", "score") == row_multiset(
        classifier.score(docs_df), "doc_id", "score"
    )


def test_classifier_scores_edge_case_rows(labelled, odd):
    input_df = odd.withColumn("score", lit("old"))
    scored_df = QualityClassifier.fit(*labelled[:2]).score(input_df)
    assert_passes_through(scored_df, input_df, "score")
    assert all(0 <= row.score <= 1 for row in scored_df.collect())
    assert len(row_multiset(scored_df.filter("doc_id IN (1, 2, 3)"), "score")) == 1


@pytest.mark.parametrize(
    "labels, score", [([], 1.0), ([(4, 1)], 1.0), ([(1, 0), (5, 0)], 0.0)]
)
def test_models_return_constant_score_with_fewer_than_two_classes(
    table, odd, labels, score
):
    assert set(
        row_multiset(
            QualityClassifier.fit(odd, table(LABEL_SCHEMA, labels)).score(odd), "score"
        )
    ) == {(score,)}
    assert set(
        row_multiset(
            QualityRules.fit(odd, table(LABEL_SCHEMA, labels)).judge(odd), "score"
        )
    ) == {(score,)}


def test_empty_input_returns_no_rows(documents, table):
    empty_df = documents([])
    labels_df = table(LABEL_SCHEMA, [(1, 1)])
    assert QualityClassifier.fit(empty_df, labels_df).score(empty_df).collect() == []
    assert QualityRules.fit(empty_df, labels_df).judge(empty_df).collect() == []


@pytest.mark.parametrize(
    "bound, rows", [(SampleLimits(7, 10_000), 7), (SampleLimits(100, 45), 4)]
)
def test_sample_respects_limits(documents, table, bound, rows):
    docs_df = documents([(i, "ten bytes.") for i in range(30)] * 2)
    labels_df = table(LABEL_SCHEMA, [(i, i % 2) for i in range(30)])
    assert (
        len(
            labelled_sample(
                docs_df, labels_df, length, bound, 1, "doc_id", "text", "quality"
            )[1]
        )
        == rows
    )


def test_log_count_ratios():
    ratios = nbsvm.log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([1, 2, 3])], np.array([1, 1, 0])
    )
    assert ratios[:5] == pytest.approx(np.log([3, 1, 1 / 2, 1 / 2, 1]), abs=1e-6)


def test_dual_svm_minimises_hinge_objective():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(80, 3))
    signs = np.sign(x @ [1, -2, 0.5] + 0.3 + rng.normal(size=80))
    weights, bias = nbsvm.fit_dual_svm([np.arange(3)] * 80, list(x), signs, 0.5, rng)

    def objective(params):
        return (
            params @ params / 2
            + 0.5 * np.maximum(0, 1 - signs * (x @ params[:3] + params[3])).sum()
        )

    solution = np.append(weights[:3], bias)
    assert objective(solution) <= 1.01 * min(
        objective(solution + step) for step in rng.normal(0, 0.05, (3000, 4))
    )


@given(TEXTS, st.integers(1, 60))
def test_ngram_indicators_are_independent_of_chunking(texts, chunk_bytes):
    texts = to_large_strings(pa.array(texts))
    chunked_indicators = [
        row
        for chunk in chunk_texts(texts, chunk_bytes)
        for row in ngram_indicators(chunk).to_pylist()
    ]
    assert ngram_indicators(texts).to_pylist() == chunked_indicators


@given(TEXTS)
def test_statistics_match_brute_force(texts):
    metrics = measure(to_large_strings(pa.array(["before", *texts]))[1:]).to_pylist()
    assert [tuple(row[name] for name in EXACT_METRICS) for row in metrics] == list(
        map(brute_force_statistics, texts)
    )


def test_rules_compute_metrics_for_edge_case_rows(labelled, odd):
    verdicts_df = QualityRules.fit(*labelled[:2]).judge(odd)
    assert_passes_through(verdicts_df, odd, "kept")
    assert row_multiset(verdicts_df, "doc_id", *EXACT_METRICS) == Counter(
        (i, *brute_force_statistics(text)) for i, text in edge_case_documents()
    )
    assert not verdicts_df.filter("base_failed AND kept").count()


def test_rules_are_accurate_on_held_out_documents(labelled, documents):
    docs_df, labels_df, held_out = labelled
    rules = QualityRules.fit(docs_df, labels_df)
    verdicts_df = rules.judge(docs_df.filter("doc_id >= 200"))
    assert len(
        set(row_multiset(verdicts_df, "doc_id", "kept")) & set(held_out)
    ) >= 0.98 * len(held_out)
    assert physical_plan(verdicts_df).count("over_batch(") == 1
    half_repeated = f"{prose(50, 1)} {prose(25, 2)} {prose(25, 2)}"
    boundary_df = documents(
        list(
            enumerate(
                [
                    prose(49, 1),
                    prose(50, 1),
                    half_repeated,
                    half_repeated.split(" ", 1)[1],
                ]
            )
        )
    )
    assert [row.base_failed for row in rules.judge(boundary_df).collect()] == [
        True,
        False,
        False,
        True,
    ]


def test_trees_enforce_monotonic_constraints_on_non_monotonic_data():
    rng = np.random.default_rng(2)
    features = rng.random((1500, 3))
    signal = (
        np.sin(9 * features[:, 0])
        + 2 * features[:, 0]
        - 2 * features[:, 1]
        + 2 * np.cos(9 * features[:, 2])
    )
    labels = (signal + rng.normal(0, 0.3, 1500) > 0).astype(int)
    trees = fit_trees(features, labels, [1, -1, 0], BoostingParams(trees=30, depth=4))
    assert np.mean((trees.margins(features) > 0) == labels) > 0.85
    margin_deltas = [
        trees.margins(features + step) - trees.margins(features)
        for step in 0.1 * np.eye(3)
    ]
    assert margin_deltas[0].min() >= -1e-12 and margin_deltas[1].max() <= 1e-12
    assert margin_deltas[2].min() < 0 < margin_deltas[2].max()

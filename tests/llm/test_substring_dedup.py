import math
import random
from collections import Counter

import pytest

from creditloom.llm.substring_dedup import remove_repeated_passages
from tests.helpers import physical_plan
from tests.llm.corpus import (
    assert_passes_through,
    edge_case_documents,
    prose,
    split_words,
)


def brute_force_dedup(rows, window):
    """Return the expected multiset of (doc id, original word count, retained words) after deduplication."""
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram, expected = {}, Counter()
    for doc_id, rank, words in sorted(docs, key=lambda doc: doc[1]):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                min_rank_by_ngram.setdefault(tuple(words[start : start + window]), rank)
                < rank
            ):
                removed_positions.update(range(start, start + window))
        expected[
            doc_id,
            len(words),
            tuple(word for i, word in enumerate(words) if i not in removed_positions),
        ] += 1
    return expected


def collect_dedup_result(result_df):
    return Counter(
        (row.doc_id, row.n_words, tuple(split_words(row.text)))
        for row in result_df.collect()
    )


def test_handles_edge_case_rows(odd):
    result_df = remove_repeated_passages(odd).checkpoint()
    assert collect_dedup_result(result_df) == brute_force_dedup(
        edge_case_documents(), 50
    )
    assert_passes_through(result_df, odd, "text")


@pytest.mark.parametrize("window", [1, 11])
def test_matches_brute_force_on_two_word_vocabulary(documents, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("ab", k=rng.randrange(45))))
        for _ in range(80)
    ]
    result_df = remove_repeated_passages(
        documents(rows), window, first_length=3, block_bytes=600
    )
    assert collect_dedup_result(result_df) == brute_force_dedup(rows, window)


def test_removes_only_full_windows_and_preserves_whitespace(documents):
    words = split_words(prose(120, 1))
    rows = [
        (1, " ".join(words)),
        (2, "short of it: " + " ".join(words[:49])),
        (3, " before\n\n" + "\t".join(words[5:55]) + "  after\tall "),
        (4, " ".join(words[:25] + words[60:85])),
        *((i, " ".join(words)) for i in range(5, 60)),
    ]
    result_df = remove_repeated_passages(documents(rows))
    texts = {row.doc_id: row.text for row in result_df.collect()}
    assert texts == dict(rows[:4]) | {3: " before\n\nafter\tall "} | dict.fromkeys(
        range(5, 60), ""
    )
    assert (
        physical_plan(result_df).split("Initial Plan")[0].count("ReusedExchange") == 3
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).collect() == []

import re
from collections import Counter

import pytest

from creditloom.llm.decontamination import Decontaminator
from tests.helpers import physical_plan
from tests.llm.corpus import (
    SHARED_PASSAGE,
    assert_passes_through,
    row_multiset,
    lower_ascii,
    edge_case_documents,
    split_words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
PASSAGE = split_words(SHARED_PASSAGE)
ITEMS = [
    (9, " ".join(PASSAGE[:14]).replace("b", "B")),
    (10, " -- ".join(PASSAGE[8:25])),
    (10, " -- ".join(PASSAGE[8:25])),
    (11, " ".join(PASSAGE[40:43])),
    (12, " ".join([*PASSAGE[50:59], "differs"])),
    (None, "one"),
    (13, "École"),
    (14, "la, LA!"),
    (15, "?!"),
    (16, None),
]


def normalise_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_matches(text):
    words = normalise_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ITEMS:
        item = normalise_words(item)
        size = min(len(item), 10)
        ngrams = [item[i : i + size] for i in range(len(item) - size + 1) if size]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return tuple(sorted(matched_positions)), tuple(
        sorted(map(str, matched_ids - {None}))
    )


@pytest.mark.parametrize("hashes", [1000, 7])
def test_mark_matches_brute_force(table, odd, either_size, hashes):
    marked_df = Decontaminator(
        table(BENCHMARK_SCHEMA, ITEMS), max_broadcast_hashes=hashes
    ).mark(odd)
    actual = Counter(
        (
            row.doc_id,
            tuple(position for span in row.hit_spans for position in range(*span)),
            tuple(row.item_ids),
        )
        for row in marked_df.collect()
    )
    assert actual == Counter(
        (doc_id, *brute_force_matches(text)) for doc_id, text in edge_case_documents()
    )
    assert_passes_through(marked_df, odd)
    assert not re.search("Python|Arrow", physical_plan(marked_df))


def test_drops_only_contaminated_documents(table, odd):
    clean_df = Decontaminator(table(BENCHMARK_SCHEMA, ITEMS)).drop_documents(odd)
    assert clean_df.columns == odd.columns
    assert row_multiset(clean_df, "doc_id", "text") == Counter(
        row for row in edge_case_documents() if not brute_force_matches(row[1])[0]
    )


def test_remove_spans_preserves_surrounding_text(table, documents):
    docs_df = documents(
        enumerate(
            [
                " (Keep) Red, FOX!  keep\nred fox red fox; end.",
                "red\tfox",
                "red  hen ",
                None,
            ],
            1,
        )
    )
    clean_df = Decontaminator(table(BENCHMARK_SCHEMA, [(1, "red fox")])).remove_spans(
        docs_df
    )
    assert dict(clean_df.collect()) == {
        1: " (Keep) keep\nend.",
        2: "",
        3: "red  hen ",
        4: None,
    }


def test_marks_long_item_in_long_document(table, documents):
    item = " ".join(f"w{i}" for i in range(30_000))
    marked_df = Decontaminator(table(BENCHMARK_SCHEMA, [(1, item)])).mark(
        documents([(1, f"before {item} after")])
    )
    assert marked_df.select("hit_spans", "item_ids").collect() == [
        ([(1, 30_001)], ["1"])
    ]


def test_candidate_scan_tokenises_and_hashes_only_once(table, odd):
    plan = physical_plan(
        Decontaminator(table(BENCHMARK_SCHEMA, ITEMS[:2]))._candidates(odd)
    )
    assert plan.count("regexp_extract_all(") == plan.count("xxhash64(words") == 1
    assert "lambdafunction" not in plan


def test_handles_empty_inputs(table, documents, odd):
    assert (
        Decontaminator(table(BENCHMARK_SCHEMA, [])).drop_documents(odd).count()
        == odd.count()
    )
    assert (
        Decontaminator(table(BENCHMARK_SCHEMA, ITEMS)).mark(documents([])).count() == 0
    )

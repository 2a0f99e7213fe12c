from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from creditloom.llm.mixing import (
    cycle_schedules,
    explode_in_training_order,
    assign_positions,
)
from creditloom.llm.spans import count_words
from tests.llm.corpus import assert_passes_through, row_multiset

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint"
SCHEDULE_SCHEMA = "source string, schedule array<double>"


def allocate_budget(sizes, weights, budget, epochs):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its epoch cap."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        rate = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source: epochs * sizes[source]
            for source in uncapped
            if rate * weights[source] > epochs * sizes[source]
        }
        if not over_cap:
            return capped | {source: rate * weights[source] for source in uncapped}
        capped |= over_cap
    return capped


@pytest.mark.parametrize("budget", [0.4, 1.5, 3.0])
def test_sampled_sizes_match_source_targets(table, either_size, budget):
    counts = {"": 3, "B": 150, "a": 8, "é": 40, "\uffff": 1, "😀": 60, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, source, 0 if source == "\uffff" else 1 + i % 9)
        for i, source in enumerate(sources)
    ]
    docs_df = table(SIZED_DOCUMENT_SCHEMA, rows)
    result_rows = assign_positions(
        docs_df, cycle_schedules(docs_df, [(2, 4), (2, 0), (2,)]), budget, 2
    ).collect()
    sizes = {
        source: sum(size for _, row_source, size in rows if row_source == source)
        for source in counts
    }
    targets = allocate_budget(sizes, dict(zip(counts, [3, 1, 2] * 3)), budget, 2)
    sampled_sizes = defaultdict(int)
    for row in result_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert len(row.positions) <= 2
        sampled_sizes[row.source] += row.size * len(row.positions)
    assert len(result_rows) == len(rows)
    assert all(abs(sampled_sizes[source] - targets[source]) <= 4.5 for source in counts)


def test_every_sequence_prefix_follows_schedules(table):
    schedules = {
        "rising": [0.0, 4.0],
        "falling": [3.0, 1.0],
        "pausing": [4.0, 0.0, 0.0, 8.0],
    }
    docs_df = table(
        SIZED_DOCUMENT_SCHEMA, [(i, list(schedules)[i % 3], 10) for i in range(600)]
    )
    sequence = explode_in_training_order(
        assign_positions(docs_df, table(SCHEDULE_SCHEMA, schedules.items()), 1.5, 2)
    ).collect()
    assert [row.position for row in sequence] == sorted(
        row.position for row in sequence
    )
    assert len({(row.doc_id, row.epoch) for row in sequence}) == len(sequence) == 900
    times = (np.arange(6000) + 0.5) / 6000
    for source, knots in schedules.items():
        weights = np.interp(times, np.linspace(0, 1, len(knots)), knots)
        for cutoff in (0.1, 0.35, 0.5, 0.65, 0.9, 1.0):
            cumulative_size = sum(
                row.size
                for row in sequence
                if row.source == source and row.position <= cutoff
            )
            assert cumulative_size == pytest.approx(
                3000 * weights[times < cutoff].sum() / weights.sum(), abs=5.1
            )


def test_mix_depends_on_seed_but_not_partitioning(table):
    docs_df = table(
        SIZED_DOCUMENT_SCHEMA, [(i, f"s{i % 2}", 1 + i % 5) for i in range(80)]
    )
    schedules_df = table(SCHEDULE_SCHEMA, [("s0", [1.0]), ("s1", [1.0, 2.0])])
    baseline = row_multiset(
        assign_positions(docs_df, schedules_df, 0.5), "doc_id", "positions"
    )
    assert baseline == row_multiset(
        assign_positions(docs_df.repartition(7), schedules_df, 0.5),
        "doc_id",
        "positions",
    )
    assert baseline != row_multiset(
        assign_positions(docs_df, schedules_df, 0.5, seed=1), "doc_id", "positions"
    )


def test_handles_edge_case_rows(table, odd):
    size = when(col("text").isNotNull(), count_words(col("text")))
    docs_df = odd.withColumns(
        {
            "size": size,
            "source": when(col("doc_id") == 4, "unlisted"),
            "target": lit("old"),
        }
    )
    result_df = assign_positions(
        docs_df, table(SCHEDULE_SCHEMA, [(None, [1.0]), ("absent", [5.0])]), 5.0, 2
    )
    assert_passes_through(result_df, docs_df, "target")
    assert all(
        len(row.positions) == (2 if row.size and not row.source else 0)
        for row in result_df.collect()
    )
    assert (
        explode_in_training_order(result_df)
        .filter("doc_id = 5")
        .select("position")
        .distinct()
        .count()
        == 6
    )


def test_empty_input_returns_no_rows(table):
    empty_df = table(SIZED_DOCUMENT_SCHEMA, [])
    assert (
        explode_in_training_order(
            assign_positions(empty_df, cycle_schedules(empty_df, [(1,)]))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "schedules", [[("a", [1.0, -1.0])], [("a", [1.0]), ("a", [2.0])]]
)
def test_rejects_invalid_schedules(table, schedules):
    with pytest.raises(Exception, match="one schedule"):
        assign_positions(
            table(SIZED_DOCUMENT_SCHEMA, [(1, "a", 5)]),
            table(SCHEDULE_SCHEMA, schedules),
        )

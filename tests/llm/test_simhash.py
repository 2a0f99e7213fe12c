"""Tests for SimHash fingerprints, Hamming distance search, connected components and near-duplicate grouping."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from creditloom.llm.batches import to_large_strings
from creditloom.llm.components import connected_components
from creditloom.llm.simhash import NearDuplicates, fingerprints
from creditloom.llm.vantage_trees import ShardTree, near_pairs, search, spanning_links
from tests.llm.corpus import (
    row_multiset,
    lower_ascii,
    edge_case_documents,
    prose,
    split_words,
)


def brute_force_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_pairs(points, radius):
    within_radius = np.bitwise_count(points[:, None] ^ points) <= radius
    return set(zip(*np.nonzero(np.triu(within_radius, 1))))


def groups_of(edges):
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.setdefault(a, {a}):
            merged = component_by_node[a] | component_by_node.get(b, {b})
            component_by_node |= dict.fromkeys(merged, merged)
    return set(map(frozenset, component_by_node.values()))


def mixed_points(count):
    """Generate unique points from equal parts uniform noise, a dense cluster and a random walk of single-bit flips."""
    rng = np.random.default_rng(count)
    part_size = count // 3
    bit_masks = np.uint64(1) << rng.integers(0, 64, (part_size, 6), np.uint64)
    cluster = np.bitwise_or.reduce(bit_masks & np.uint64(0xFF00FF00FF00FF00), axis=1)
    random_walk = ~np.bitwise_xor.accumulate(bit_masks[:, 0])
    return np.unique(
        np.concatenate(
            [rng.integers(0, 2**64, part_size, np.uint64), cluster, random_walk]
        )
    )


@given(st.lists(st.text("aAbÉ \n", max_size=30), min_size=1, max_size=6))
def test_fingerprints_match_brute_force(texts):
    actual = (
        fingerprints(to_large_strings(pa.array(texts)), 3).to_numpy().view(np.uint64)
    )
    assert actual.tolist() == list(map(brute_force_fingerprint, texts))


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_tree_search_matches_brute_force(radius):
    points = mixed_points(4500)
    assert {
        pair for pairs in search(points, radius) for pair in zip(*pairs)
    } == brute_force_pairs(points, radius)


def test_overlapping_shards_preserve_pairs_and_connectivity(spark):
    points = mixed_points(1800)
    signed_points = points.view(np.int64)
    expected = Counter(
        tuple(sorted(signed_points[[i, j]])) for i, j in brute_force_pairs(points, 2)
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed_points}))
    assert (
        row_multiset(near_pairs(fingerprints_df, 2, max_shard_points=300), "a", "b")
        == expected
    )
    assert groups_of(
        spanning_links(fingerprints_df, 2, max_shard_points=300).collect()
    ) == groups_of(expected)


def test_dense_cluster_is_distributed_across_shards():
    points = mixed_points(60_000)
    routed_batches = ShardTree.plan(points[::20], 2, 100).route(
        [pa.record_batch({"fingerprint": points.view(np.int64)})]
    )
    assert (
        np.bincount(np.concatenate([batch["shard"] for batch in routed_batches])).max()
        < 2 * 2000
    )


def test_connected_components_on_path_and_star_graphs(table, either_size):
    edges = [
        *((i, i + 1) for i in range(40)),
        *((i, 999) for i in range(100, 160)),
        (-5, -6),
        (-6, -5),
        (77, 77),
    ]
    roots = connected_components(table("a bigint, b bigint", edges)).collect()
    assert groups_of(roots) == groups_of(edges[:-1])
    assert len(roots) == 41 + 61 + 2 and len({row.root for row in roots}) == 3


def test_groups_near_duplicates_transitively(documents):
    words = split_words(prose(400, 1))
    rows = [(100 - i, " ".join(words[2 * i : 300 + 2 * i])) for i in range(25)] + [
        (i, prose(50, i)) for i in range(9)
    ]
    simhashes = np.array([brute_force_fingerprint(text) for _, text in rows], np.uint64)
    edges = [(rows[i][0], rows[j][0]) for i, j in brute_force_pairs(simhashes, 2)] + [
        (i, i) for i, _ in rows
    ]
    expected = Counter(
        (member, min(group), len(group))
        for group in groups_of(edges)
        for member in group
    )
    near_duplicates = NearDuplicates(documents(rows))
    assert max(size for _, _, size in expected) > 3
    assert (
        row_multiset(
            near_duplicates.groups(), "doc_id", "component_id", "component_size"
        )
        == expected
    )
    assert row_multiset(near_duplicates.deduplicated(), "doc_id") == Counter(
        {(min_id,) for _, min_id, _ in expected}
    )


def test_handles_edge_case_rows(odd, either_size):
    near_duplicates = NearDuplicates(odd)
    simhashes = [
        (doc_id, brute_force_fingerprint(text))
        for doc_id, text in edge_case_documents()
    ]
    min_ids = {
        simhash: min(
            (i for i, other in simhashes if other == simhash and i is not None),
            default=None,
        )
        for _, simhash in simhashes
    }
    groups = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in near_duplicates.groups().collect()
    )
    assert groups == Counter(
        (doc_id, simhash, min_ids[simhash]) for doc_id, simhash in simhashes
    )
    deduped_df = near_duplicates.deduplicated()
    assert deduped_df.columns == odd.columns
    assert Counter(
        (brute_force_fingerprint(row.text), row.doc_id) for row in deduped_df.collect()
    ) == Counter(min_ids.items())


def test_empty_input_returns_no_rows(documents):
    near_duplicates = NearDuplicates(documents([]))
    assert (
        near_duplicates.groups().collect()
        == near_duplicates.deduplicated().collect()
        == []
    )

"""Tests for tree scoring with the top levels evaluated using bit-packed split results."""

import numpy as np
import pyarrow as pa
import pytest

from creditloom.functions import kernels


@pytest.mark.parametrize("depth, rows", [(0, 5), (1, 0), (3, 1), (5, 333), (10, 333)])
def test_bit_packed_scoring_matches_naive_traversal(monkeypatch, depth, rows):
    monkeypatch.setattr(kernels, "_ROWS_PER_STEP", 100)
    rng = np.random.default_rng(depth)
    tree_size = 2 ** (depth + 1) - 1
    nodes = np.arange(5 * tree_size)
    roots = np.arange(5) * tree_size
    is_split = (nodes % tree_size < tree_size // 2) & (rng.random(len(nodes)) < 0.9)
    children = np.stack(
        [nodes + is_split * (nodes % tree_size + offset) for offset in (1, 2)], axis=1
    )
    feature = rng.integers(3, size=len(nodes))
    threshold = rng.integers(9, size=len(nodes)).astype(float)
    trees = kernels.PackedTrees(
        roots, depth, feature, threshold, children.ravel(), rng.random(len(nodes))
    )
    values = rng.choice([*range(9), np.nan, np.inf], (4, rows))

    def score_row(row):
        total = 0.0
        for node in roots:
            while is_split[node]:
                node = children[node, int(row[feature[node]] > threshold[node])]
            total += trees.leaf[node]
        return total

    actual = kernels.sum_leaf_values(
        trees,
        kernels.extract_top_levels(trees, 4, together=2),
        list(map(pa.array, values)),
    )
    assert actual.to_pylist() == list(map(score_row, values.T))

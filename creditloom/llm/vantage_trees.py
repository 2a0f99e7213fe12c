"""Find all pairs of 64-bit fingerprints within a Hamming radius using vantage-point trees.

Each node partitions its points by distance to a vantage point. By the triangle inequality, the distances of two points
within the radius of each other differ by at most the radius. Extending the inner branch that far past the boundary
therefore puts both points of every near pair in the same branch, so no cross-branch comparisons are needed.

The top of the tree is built from a sample, and its overlapping leaves are the shards that Spark processes in parallel.
Each task builds the rest of the tree for its shard. The sample affects only shard balance, never the resulting pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import shiftrightunsigned, xxhash64

MAX_SHARD_POINTS = 1_000_000
MAX_SAMPLE_POINTS = 1_000_000

_MIN_SHARD_POINTS = 2_000
_SAMPLE_POINTS_PER_SHARD = 64
_LEAF_POINTS = 384
_VANTAGE_CANDIDATES = 3
_MAX_BRANCH_SHARE = 0.85
_COMPARISONS_PER_BATCH = 1 << 18
_LINK_SCHEMA = "a bigint, b bigint"


class Split(NamedTuple):
    """A split by distance to the vantage point: inner up to ``boundary + radius``, outer above ``boundary``."""

    share_of_pairs: float
    vantage: int
    boundary: int

    def branches(
        self, points: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count(points ^ np.uint64(self.vantage))
        return distances <= self.boundary + radius, distances > self.boundary


class ShardTree(NamedTuple):
    """The top of a tree as parallel arrays. A node's children are ``inner`` and ``inner + 1``; a shard has inner 0."""

    vantage: np.ndarray
    boundary: np.ndarray
    inner: np.ndarray
    radius: int

    @classmethod
    def plan(cls, sample: np.ndarray, radius: int, leaf_size: float) -> ShardTree:
        """Split breadth-first until no leaf exceeds ``leaf_size``, with at most two nodes per sampled point."""
        rng = np.random.default_rng(0)
        nodes = []
        level = [np.sort(sample)]
        while level:
            next_level_start = len(nodes) + len(level)
            next_level = []
            for points in level:
                inner = next_level_start + len(next_level)
                should_split = len(points) > leaf_size and inner < 2 * len(sample)
                split = _best_split(points, radius, rng) if should_split else None
                nodes.append(
                    (split.vantage, split.boundary, inner) if split else (0, 0, 0)
                )
                next_level += (
                    [points[branch] for branch in split.branches(points, radius)]
                    if split
                    else []
                )
            level = next_level
        vantage, boundary, inner = np.array(nodes, np.uint64).T
        return cls(
            vantage.copy(), boundary.astype(np.int16), inner.astype(np.int32), radius
        )

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches that pair each fingerprint with every shard it belongs to."""
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            node = np.zeros(len(points), np.int32)
            while len(points):
                is_leaf = self.inner[node] == 0
                yield pa.record_batch(
                    {
                        "shard": node[is_leaf],
                        "fingerprint": points[is_leaf].view(np.int64),
                    }
                )
                margin = (
                    np.bitwise_count(points ^ self.vantage[node]) - self.boundary[node]
                )
                inner_mask = ~is_leaf & (margin <= self.radius)
                outer_mask = ~is_leaf & (margin > 0)
                points = np.concatenate([points[inner_mask], points[outer_mask]])
                node = np.concatenate(
                    [self.inner[node[inner_mask]], self.inner[node[outer_mask]] + 1]
                )


def near_pairs(
    fingerprints: DataFrame, radius: int, max_shard_points: int = MAX_SHARD_POINTS
) -> DataFrame:
    """Return every pair ``a < b`` of the distinct ``fingerprint`` values that differ in at most ``radius`` bits."""

    def find_pairs(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        a, b = np.concatenate(
            [np.zeros((2, 0), int), *search(points.view(np.uint64), radius)], axis=1
        )
        return pa.table({"a": points[a], "b": points[b]})

    return (
        _group_by_shard(fingerprints, radius, max_shard_points)
        .applyInArrow(find_pairs, _LINK_SCHEMA)
        .distinct()
    )


def spanning_links(
    fingerprints: DataFrame, radius: int, max_shard_points: int = MAX_SHARD_POINTS
) -> DataFrame:
    """Return edges (a, b) with the same connected components as :func:`near_pairs`, at most one per point per shard."""

    def find_links(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        roots = np.arange(len(points))
        for pairs in batched(search(points.view(np.uint64), radius), 256):
            roots = _merge_components(roots, np.concatenate(pairs, axis=1))
        is_non_root = points[roots] != points
        return pa.table({"a": points[roots[is_non_root]], "b": points[is_non_root]})

    return _group_by_shard(fingerprints, radius, max_shard_points).applyInArrow(
        find_links, _LINK_SCHEMA
    )


def search(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield (2, n) arrays of the index pairs i < j of all points within the radius. Pairs may be duplicated."""
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        split = (
            _best_split(node_points, radius, rng)
            if len(node_points) > _LEAF_POINTS
            else None
        )
        if split and split.share_of_pairs < 1:
            stack += [indices[branch] for branch in split.branches(node_points, radius)]
            continue
        batch_size = math.ceil(_COMPARISONS_PER_BATCH / max(len(node_points), 1))
        for start in range(0, len(node_points), batch_size):
            is_near = (
                np.bitwise_count(
                    node_points[start : start + batch_size, None] ^ node_points[start:]
                )
                <= radius
            )
            i, j = np.divmod(np.flatnonzero(is_near), is_near.shape[1])
            if (i < j).any():
                yield indices[start + np.stack([i, j])[:, i < j]]


def _group_by_shard(
    fingerprints: DataFrame, radius: int, max_shard_points: int
) -> GroupedData:
    points = fingerprints.select("fingerprint")
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    point_count = max(points.count(), 1)
    shard_size = min(
        max_shard_points, max(_MIN_SHARD_POINTS, point_count // parallelism)
    )
    sample_fraction = min(
        _SAMPLE_POINTS_PER_SHARD / shard_size, MAX_SAMPLE_POINTS / point_count, 0.25
    )
    sample = points.filter(
        shiftrightunsigned(xxhash64("fingerprint"), 1) < sample_fraction * 2.0**63
    ).toArrow()
    tree = ShardTree.plan(
        sample["fingerprint"].to_numpy().view(np.uint64),
        radius,
        sample_fraction * shard_size,
    )
    return points.mapInArrow(tree.route, "shard int, fingerprint bigint").groupBy(
        "shard"
    )


def _best_split(
    points: np.ndarray, radius: int, rng: np.random.Generator
) -> Split | None:
    """Return the split that leaves the fewest pairs to compare, or None if none shrinks both branches enough.

    A distant vantage point separates a tight cluster better than one of its members does, so both kinds are tried.
    """
    splits = []
    for vantage in (
        *rng.integers(0, 2**64, _VANTAGE_CANDIDATES - 1, np.uint64),
        points[rng.integers(len(points))],
    ):
        distance_cdf = np.cumsum(
            np.bincount(np.bitwise_count(points ^ vantage), minlength=65 + radius)
        ) / len(points)
        inner = distance_cdf[radius:]
        outer = 1 - distance_cdf[:65]
        pair_shares = np.where(
            np.maximum(inner, outer) <= _MAX_BRANCH_SHARE, inner**2 + outer**2, np.inf
        )
        splits.append(
            Split(float(pair_shares.min()), int(vantage), int(pair_shares.argmin()))
        )
    return min(splits) if min(splits).share_of_pairs < np.inf else None


def _merge_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the components connected by ``pairs`` and return the smallest index in each point's component."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots

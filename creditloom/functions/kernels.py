"""Vectorised kernels over Arrow batches, for loops that Spark SQL cannot express efficiently.

This module is pickled by value, so executors need NumPy and PyArrow installed but not this package.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCORES_PER_PACK = 500_000

# Up to this depth, evaluating every split as a bitmask over the rows is cheaper than a per-row split lookup.
TOP_TREE_LEVELS = 7

# Chunk sizes that keep the working set within a core's cache.
_ROWS_PER_STEP = 1 << 14
_WORDS_PER_CHUNK = 1 << 16


class PackedTrees(NamedTuple):
    """The nodes of an ensemble as parallel arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    leaf: np.ndarray


class TreeTopLevels(NamedTuple):
    """Top levels of a group of trees: distinct thresholds per feature, split indices into them, and path end nodes."""

    thresholds: list[np.ndarray]
    splits: np.ndarray
    ends: np.ndarray


def extract_top_levels(
    trees: PackedTrees, features: int, together: int = 128
) -> list[TreeTopLevels]:
    """Extract an ensemble's top levels for :func:`compute_decision_paths`.

    Identical splits are deduplicated within each group of ``together`` trees.
    """
    top_levels = []
    for start in range(0, len(trees.roots), together):
        frontier = trees.roots[start : start + together, None]
        nodes = frontier[:, :0]
        for _ in range(min(trees.depth, TOP_TREE_LEVELS)):
            nodes = np.hstack([nodes, frontier])
            frontier = trees.children[np.hstack([2 * frontier, 2 * frontier + 1])]
        thresholds, splits = [], np.zeros_like(nodes)
        for feature in range(features):
            uses_feature = trees.feature[nodes] == feature
            distinct, indices = np.unique(
                trees.threshold[nodes[uses_feature]], return_inverse=True
            )
            splits[uses_feature] = indices + sum(map(len, thresholds))
            thresholds.append(distinct)
        top_levels.append(TreeTopLevels(thresholds, splits, frontier))
    return top_levels


def compute_decision_paths(
    goes_right: np.ndarray, splits: np.ndarray, rows: int
) -> Iterator[np.ndarray]:
    """Yield each tree's decision paths as one byte per row, with bit n set if the row goes right at level n.

    ``goes_right`` holds a packed bitmask of rows for each split index. ``splits`` holds each tree's split indices,
    ordered by level and then by the path leading to each split.
    """
    words = np.pad(goes_right, [(0, 0), (0, -goes_right.shape[1] % 8)]).view(np.int64)
    n_paths = splits.shape[1] + 1
    size = words.shape[1]
    trees_per_chunk = max(1, _WORDS_PER_CHUNK // (n_paths * size))
    for start in range(0, len(splits), trees_per_chunk):
        chunk = splits[start : start + trees_per_chunk].T
        on_path = np.empty((n_paths, chunk.shape[1], size), np.int64)
        paths = np.zeros((chunk.shape[1], rows), np.uint8)
        on_path[0] = ~0
        for width in (1 << level for level in range(n_paths.bit_length() - 1)):
            left = on_path[:width]
            right = on_path[width : 2 * width]
            words.take(chunk[width - 1 : 2 * width - 1], axis=0, out=right, mode="wrap")
            right &= left
            if 2 * width < n_paths:
                left ^= right
            paths += np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), axis=1, count=rows
            ) * np.uint8(width)
        yield from paths


def sum_leaf_values(
    trees: PackedTrees, top_levels: list[TreeTopLevels], features: list[pa.Array]
) -> pa.Array:
    """Sum the predicted leaf values across all trees for each row in a batch."""
    columns = [feature.to_numpy(zero_copy_only=False) for feature in features]
    totals = np.zeros(len(features[0]))
    for start in range(0, len(totals), _ROWS_PER_STEP):
        values = np.stack(
            [column[start : start + _ROWS_PER_STEP] for column in columns]
        )
        chunk_totals = totals[start : start + _ROWS_PER_STEP]
        n_rows = values.shape[1]
        row_indices = np.arange(n_rows)
        feature_offsets = trees.feature * n_rows
        for thresholds, splits, end_nodes in top_levels:
            goes_right = np.vstack(
                [
                    np.packbits(col > cuts[:, None], axis=1)
                    for col, cuts in zip(values, thresholds)
                ]
            )
            for tree_end_nodes, paths in zip(
                end_nodes, compute_decision_paths(goes_right, splits, n_rows)
            ):
                node = tree_end_nodes.take(paths, mode="wrap")
                for _ in range(trees.depth - TOP_TREE_LEVELS):
                    value = values.take(
                        feature_offsets.take(node, mode="wrap") + row_indices,
                        mode="wrap",
                    )
                    child = (
                        node + node + (value > trees.threshold.take(node, mode="wrap"))
                    )
                    node = trees.children.take(child, mode="wrap")
                chunk_totals += trees.leaf.take(node, mode="wrap")
    return pa.array(totals)


def pack_scores(
    batches: Iterator[pa.RecordBatch], bounds: list[list[float]]
) -> Iterator[pa.RecordBatch]:
    """Pack (label, scores...) rows into binary arrays of distinct scores and counts per model, range and label."""

    def pack(table: pa.Table) -> Iterator[pa.RecordBatch]:
        labels, *columns = (column.to_numpy() for column in table.columns)
        for (model, scores), label in itertools.product(enumerate(columns), (0, 1)):
            distinct, counts = np.unique(
                scores[(labels == label) & ~np.isnan(scores)], return_counts=True
            )
            offsets = [
                0,
                *np.searchsorted(distinct, bounds[model]).tolist(),
                len(distinct),
            ]
            keys = [
                [model] * (len(offsets) - 1),
                np.arange(len(offsets) - 1),
                [label] * (len(offsets) - 1),
            ]
            packed = [
                [array[a:b].tobytes() for a, b in itertools.pairwise(offsets)]
                for array in (distinct, counts)
            ]
            yield pa.record_batch(
                [*keys, *packed], ["model", "range", "label", "scores", "counts"]
            )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _SCORES_PER_PACK:
            yield from pack(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield from pack(pa.Table.from_batches(buffer))


def compute_range_metrics(packed: pa.Table, threshold: float) -> pa.Table:
    """Compute the confusion matrix and concordant pair count for one range of packed scores. Ties count as 0.5."""

    def unpack(name: str, dtype: type, label: int) -> np.ndarray:
        return np.frombuffer(
            b"".join(
                packed[name].filter(packed["label"].to_numpy() == label).to_pylist()
            ),
            dtype,
        )

    (neg, n_neg), (pos, n_pos) = (
        (unpack("scores", float, i), unpack("counts", np.int64, i)) for i in (0, 1)
    )
    order = np.argsort(neg)
    neg = neg[order]
    cum_neg = np.concatenate([[0], np.cumsum(n_neg[order])])
    concordant = (
        cum_neg[np.searchsorted(neg, pos, "left")]
        + cum_neg[np.searchsorted(neg, pos, "right")]
    ) / 2
    tp = n_pos[pos > threshold].sum()
    tn = cum_neg[np.searchsorted(neg, threshold, "right")]
    metrics = {
        "tp": tp,
        "fp": cum_neg[-1] - tn,
        "tn": tn,
        "fn": n_pos.sum() - tp,
        "pairs": (n_pos * concordant).sum(),
    }
    return pa.table(
        {key: packed[key].slice(0, 1) for key in ("model", "range")}
        | {k: [v] for k, v in metrics.items()}
    )


def pack_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack (fold, label, features) rows into one binary block per batch and fold."""
    for batch in filter(len, batches):
        folds, labels = (column.to_numpy() for column in batch.columns[:2])
        features = batch.column(2).flatten().to_numpy().reshape(len(batch), -1)
        for fold in np.unique(folds).tolist():
            packed = (
                [array[folds == fold].T.tobytes()] for array in (labels, features)
            )
            yield pa.record_batch([[fold], *packed], ["fold", "labels", "features"])


def sum_log_loss(
    blocks: Iterator[tuple], models: list[tuple[int | None, np.ndarray]]
) -> list[np.ndarray]:
    """Accumulate each model's row count, positive count, log loss, gradient and flattened Hessian.

    Each model is a (held-out fold, coefficients) pair, with the intercept as the last coefficient.
    """
    coefficients = np.stack([coef for _, coef in models])
    n_terms = coefficients.shape[1]
    totals = np.zeros((len(models), 3 + n_terms + n_terms**2))
    for fold, labels, features in blocks:
        labels, values = np.frombuffer(labels, np.int8).astype(float), np.ones(
            (n_terms, len(labels))
        )
        values[:-1] = np.frombuffer(features, np.float32).reshape(-1, len(labels))
        for (held_out, _), margins, total in zip(models, coefficients @ values, totals):
            if fold == held_out:
                continue
            min_odds = np.exp(-np.minimum(np.abs(margins), 100))
            max_prob = 1 / (1 + min_odds)
            loss = (
                np.maximum(margins, 0).sum() - margins @ labels - np.log(max_prob).sum()
            )
            total[:3] += len(labels), labels.sum(), loss
            total[3 : 3 + n_terms] += values @ (
                np.copysign(max_prob - 0.5, margins) + 0.5 - labels
            )
            total[3 + n_terms :] += (
                (values * (min_odds * max_prob**2)) @ values.T
            ).ravel()
    return [totals]


def pair_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute one task's count, means, min/max and centred sums per column pair, using pairwise-complete rows.

    Matrix entry (a, b) describes column a over the rows where b is also present. Each column is shifted by a typical
    value for numerical stability. Min and max only detect constant columns, so they stop updating once they differ.
    """
    origins = np.full(width, np.nan)
    count, sums, squares, products = np.zeros((4, width, width))
    low = np.full((width, width), np.inf)
    high = np.full((width, width), -np.inf)
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        present = ~np.isnan(values)
        for a in np.flatnonzero(np.isnan(origins) & present.any(axis=1)):
            origins[a] = np.median(values[a, present[a]])
        deviations = np.where(present, values - origins[:, None], 0)
        mask = present.astype(float)
        count += mask @ mask.T
        sums += deviations @ mask.T
        squares += deviations**2 @ mask.T
        products += deviations @ deviations.T
        for a, b in zip(*np.nonzero(low >= high)):
            paired_values = values[a, present[a] & present[b]]
            low[a, b], high[a, b] = paired_values.min(
                initial=low[a, b]
            ), paired_values.max(initial=high[a, b])
    shifts = sums / np.maximum(count, 1)
    x_stats = {
        "mean": origins[:, None] + shifts,
        "squares": squares - sums * shifts,
        "low": low,
        "high": high,
    }
    matrices = {"n": count, "products": products - sums * shifts.T}
    matrices |= {f"x_{name}": x_stats[name] for name in x_stats} | {
        f"y_{name}": x_stats[name].T for name in x_stats
    }
    pairs = {name: matrix[np.triu_indices(width)] for name, matrix in matrices.items()}
    yield pa.record_batch(
        {"pair": np.arange(len(pairs["n"]), dtype=np.int32), **pairs}
    ).filter(pairs["n"] > 0)


def count_discordant(cells: pa.Table) -> pa.Table:
    """Return the weighted count of discordant pairs among (x, y, weight) cells, excluding ties.

    With the cells sorted by y, discordant pairs are the inversions of x. Each inversion is counted at the most
    significant bit where the two x ranks differ, which takes one linear pass per bit.
    """
    x, y, weight = (cells[name].to_numpy() for name in ("x", "y", "weight"))
    order = np.lexsort((x, y))
    rank = np.unique(x[order], return_inverse=True)[1]
    weight = weight[order]
    discordant = 0.0
    for bit in reversed(range(int(rank.max()).bit_length())):
        is_bit_set = ((rank >> bit) & 1).astype(bool)
        prefix_weight = np.cumsum(weight * is_bit_set) - weight * is_bit_set
        is_run_start = np.diff(rank >> (bit + 1), prepend=-1) != 0
        prefix_weight -= np.maximum.accumulate(prefix_weight * is_run_start)
        discordant += float(
            np.sum(prefix_weight * (weight * ~is_bit_set).astype(float))
        )
        order = np.argsort(is_bit_set, kind="stable")
        rank, weight = rank[order], weight[order]
    return pa.table({"pair": cells["pair"].slice(0, 1), "discordant": [discordant]})

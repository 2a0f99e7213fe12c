"""K-means implemented with DataFrame aggregations.

MLlib's seeded initialisation depends on how the rows are partitioned, and its DataFrame API takes no initial centres.
Labels have to be reproducible and refreshable, so Lloyd's algorithm runs here as one ``groupBy`` per iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, avg, count, expr

from creditloom.columns import quoted
from creditloom.functions.numbers import sql_double

MAX_ITERATIONS = 300

# Convergence threshold on the sum of squared centre shifts in one iteration.
TOLERANCE = 1e-4

# Maximum number of cells in the grid summary, regardless of the number of points.
_MAX_GRID_CELLS = 1_000_000
_GRID_STEPS_PER_DEVIATION = 8
_RESTARTS = 10


@dataclass
class Clustering:
    """State of a k-means run. ``sizes``, ``centres`` and ``within_ss`` come from assigning points to ``anchors``.

    ``anchors`` holds the centres from before the last update. An empty cluster keeps its previous centre.
    """

    centres: np.ndarray
    anchors: np.ndarray | None = None
    sizes: np.ndarray | None = None
    within_ss: np.ndarray | None = None
    iterations: int = 0

    @property
    def settled(self) -> bool:
        """Whether the run has converged or reached the iteration limit."""
        if self.anchors is None:
            return False
        return (
            self.iterations >= MAX_ITERATIONS
            or np.sum((self.centres - self.anchors) ** 2) <= TOLERANCE
        )


def nearest_centre(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to each row, breaking ties by lowest index."""
    return expr(_nearest_sql(_distances_sql(feature_cols, _as_sql(centres))))


def cluster_from_centres(
    points_df: DataFrame, feature_cols: Sequence[str], centres: np.ndarray
) -> Clustering:
    """Run k-means from the given initial centres, preserving their cluster IDs."""
    run = Clustering(np.array(centres, dtype=float))
    while not run.settled:
        _update_centres(points_df, feature_cols, [run])
    return run


def cluster_seeded(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    k_values: Sequence[int],
    seed: int,
) -> list[Clustering]:
    """Run k-means on standardised points for each value of k. All runs share each scan of the data.

    Initial centres come from the best of several k-means++ runs on a bounded grid summary, so the full table usually
    converges in two or three scans instead of dozens. Empty clusters are reinitialised where the data allows it.
    """
    cells, weights = _grid_summary(points_df, feature_cols)
    if not len(cells):
        cells, weights = np.zeros((1, len(feature_cols))), np.ones(1)
    runs = [Clustering(_best_start(cells, weights, k, seed)) for k in k_values]
    active = runs
    while active:
        _update_centres(points_df, feature_cols, active)
        active = [
            run
            for run in active
            if _refill_empty_cluster(points_df, feature_cols, run) or not run.settled
        ]
    return runs


def _update_centres(
    points_df: DataFrame, feature_cols: Sequence[str], runs: Sequence[Clustering]
) -> None:
    """Update each run's centres in place to the means of their assigned points.

    The centres enter the plan as an array value rather than as inlined scalar literals. The generated code is then
    the same in every iteration, and is compiled only once.
    """
    max_k = max(len(run.centres) for run in runs)
    padded = np.full((len(runs), max_k, len(feature_cols)), np.inf)
    for run_centres, run in zip(padded, runs):
        run_centres[: len(run.centres)] = run.centres
    centres_sql = ", ".join(
        f"array({', '.join(literals)})"
        for literals in _as_sql(padded.reshape(len(runs), -1))
    )
    centre_exprs = [
        [f"_centres[{i}]" for i in indices]
        for indices in np.arange(padded[0].size).reshape(max_k, -1)
    ]
    quoted_cols = [quoted(name) for name in feature_cols]
    cluster_stats = (
        points_df.selectExpr(
            *quoted_cols, f"posexplode(array({centres_sql})) AS (run, _centres)"
        )
        .selectExpr(
            *quoted_cols,
            "run",
            f"{_distances_sql(feature_cols, centre_exprs)} AS _distances",
        )
        .selectExpr(*quoted_cols, "run", f"{_nearest_sql('_distances')} AS cluster")
        .groupBy("run", "cluster")
        .agg(
            expr("count(*) AS size"),
            expr(f"array({', '.join(f'avg({name})' for name in quoted_cols)}) AS mean"),
            expr(
                f"count(*) * ({' + '.join(f'var_pop({name})' for name in quoted_cols)}) AS within_ss"
            ),
        )
        .collect()
    )
    for run in runs:
        run.anchors = run.centres.copy()
        run.sizes, run.within_ss = np.zeros(len(run.centres), dtype=int), np.zeros(
            len(run.centres)
        )
        run.iterations += 1
    for row in cluster_stats:
        run = runs[row.run]
        run.centres[row.cluster], run.sizes[row.cluster], run.within_ss[row.cluster] = (
            row.mean,
            row.size,
            row.within_ss,
        )


def _refill_empty_cluster(
    points_df: DataFrame, feature_cols: Sequence[str], run: Clustering
) -> bool:
    """Reinitialise one empty cluster at the point farthest from all non-empty ones. Return whether a centre moved."""
    if (
        run.sizes.all()
        or run.iterations >= MAX_ITERATIONS
        or run.within_ss.sum() <= 1e-20
    ):
        return False
    distance = array_min(
        expr(_distances_sql(feature_cols, _as_sql(run.centres[run.sizes > 0])))
    )
    quoted_cols = [quoted(name) for name in feature_cols]
    run.centres[np.argmin(run.sizes)] = (
        points_df.orderBy(distance.desc(), *quoted_cols).select(*quoted_cols).first()
    )
    return True


def _as_sql(matrix: np.ndarray) -> list[list[str]]:
    return [[sql_double(value) for value in row] for row in matrix]


def _distances_sql(
    feature_cols: Sequence[str], centres: Sequence[Sequence[str]]
) -> str:
    """Build a SQL array of the squared distances from a row to each centre."""

    def squared_distance(centre: Sequence[str]) -> str:
        axes = zip(feature_cols, centre, strict=True)
        return " + ".join(f"power({quoted(name)} - {value}, 2)" for name, value in axes)

    return f"array({', '.join(map(squared_distance, centres))})"


def _nearest_sql(distances: str) -> str:
    return f"int(array_position({distances}, array_min({distances}))) - 1"


def _grid_summary(
    points_df: DataFrame, feature_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and count of each non-empty grid cell. Bins are fine near the origin and coarse in the tails."""
    max_bin = max(0, (int(_MAX_GRID_CELLS ** (1 / len(feature_cols))) - 1) // 2)
    quoted_cols = [quoted(name) for name in feature_cols]
    bin_exprs = (
        f"rint(asinh({name}) * {_GRID_STEPS_PER_DEVIATION})" for name in quoted_cols
    )
    bin_cols = [
        expr(f"int(greatest(-{max_bin}, least({max_bin}, {bin_expr})))")
        for bin_expr in bin_exprs
    ]
    rows = sorted(
        points_df.groupBy(*bin_cols).agg(count("*"), *map(avg, quoted_cols)).collect()
    )
    summary = np.array([row[len(bin_cols) :] for row in rows], dtype=float).reshape(
        -1, len(quoted_cols) + 1
    )
    return summary[:, 1:], summary[:, 0]


def _best_start(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-inertia centres from several restarts on the grid summary, sorted by coordinates."""
    rng = np.random.default_rng(seed)
    candidates = [
        _settle(cells, weights, _init_kmeans_plus_plus(cells, weights, k, rng))
        for _ in range(_RESTARTS)
    ]
    best = min(
        candidates,
        key=lambda centres: np.round(
            weights @ _squared_distances(cells, centres).min(axis=1), 6
        ),
    )
    return best[np.lexsort(np.round(best, 9).T[::-1])]


def _init_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k-means++ centres in proportion to cell weight times squared distance to the nearest chosen centre."""
    centres, sampling_weights = [], weights
    for _ in range(k):
        sampling_weights = sampling_weights if sampling_weights.any() else weights
        centres.append(
            cells[rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(cells, np.array(centres)).min(
            axis=1
        )
    return np.array(centres)


def _settle(cells: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    previous_assignments = None
    for _ in range(MAX_ITERATIONS):
        assignments = _squared_distances(cells, centres).argmin(axis=1)
        if np.array_equal(assignments, previous_assignments):
            break
        membership = (assignments == np.arange(len(centres))[:, None]) * weights
        non_empty = membership.any(axis=1)
        centres[non_empty] = (
            membership[non_empty]
            @ cells
            / membership[non_empty].sum(axis=1, keepdims=True)
        )
        previous_assignments = assignments
    return centres


def _squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        np.subtract.outer(cells[:, axis], centres[:, axis]) ** 2
        for axis in range(cells.shape[1])
    )

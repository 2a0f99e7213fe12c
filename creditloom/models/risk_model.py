"""A fitted model as plain data: imputation and scaling parameters, plus weights or trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exp, expr, lit, try_divide

from creditloom.functions.kernels import (
    PackedTrees,
    extract_top_levels,
    sum_leaf_values,
)
from creditloom.functions.numbers import sql_double
from creditloom.operators.scaling import ScalingParams

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"

NODE_SCHEMA = pa.schema(
    [
        ("tree_no", pa.int32()),
        ("node_no", pa.int32()),
        ("feature", pa.string()),
        ("threshold", pa.float64()),
        ("left_no", pa.int32()),
        ("right_no", pa.int32()),
        ("leaf", pa.float64()),
    ]
)
NODE_ORDER = [("tree_no", "ascending"), ("node_no", "ascending")]


@dataclass(frozen=True)
class RiskModel:
    """A fitted model bundled with its feature preprocessing to prevent training-serving skew.

    Tree traversal starts at node 0 and goes left when the standardised feature is at most the threshold. A random
    forest's probability is the mean of the leaf values reached. Other families apply the logistic function to the
    intercept plus the sum of either the leaf values or the weighted standardised features.
    """

    family: str
    scalings: Sequence[ScalingParams]
    intercept: float = 0.0
    weights: Sequence[float] = ()
    nodes: pa.Table = field(default_factory=NODE_SCHEMA.empty_table)
    version_id: int | None = None

    @property
    def features(self) -> list[str]:
        """The names of the model's input columns."""
        return [scaling.feature for scaling in self.scalings]

    def probability(self) -> Column:
        """Return the probability of label 1 for a batch or streaming DataFrame containing :attr:`features`."""
        if self.family == LOGISTIC_REGRESSION:
            margin = " + ".join(
                [sql_double(self.intercept), *self.contributions_sql().values()]
            )
            return expr(f"1 / (1 + exp(-({margin})))")
        trees = self._pack()
        top_levels = extract_top_levels(trees, len(self.scalings))
        leaf_sum_udf = arrow_udf(
            lambda *features: sum_leaf_values(trees, top_levels, features), "double"
        )
        leaf_sum = leaf_sum_udf(*(expr(scaling.sql()) for scaling in self.scalings))
        if self.family == RANDOM_FOREST:
            return try_divide(leaf_sum, lit(len(trees.roots)))
        return 1 / (1 + exp(-(leaf_sum + self.intercept)))

    def contributions_sql(self) -> dict[str, str]:
        """Return a SQL expression for each feature's contribution to the logistic regression margin."""
        if self.family != LOGISTIC_REGRESSION:
            raise ValueError(
                f"Only a {LOGISTIC_REGRESSION} adds its features up; this model is {self.family}."
            )
        terms = zip(self.scalings, self.weights, strict=True)
        return {
            scaling.feature: f"{sql_double(weight)} * {scaling.sql()}"
            for scaling, weight in terms
        }

    def _pack(self) -> PackedTrees:
        nodes = self.nodes.sort_by(NODE_ORDER)
        roots, children = link_nodes(nodes)
        feature_idx = pc.index_in(
            nodes["feature"], pa.array(self.features, pa.string())
        )
        return PackedTrees(
            roots=roots,
            depth=int(node_depths(roots, children).max(initial=0)),
            feature=feature_idx.fill_null(0).to_numpy().astype(np.intp),
            threshold=nodes["threshold"].fill_null(0.0).to_numpy(),
            children=children.ravel(),
            leaf=nodes["leaf"].fill_null(0.0).to_numpy(),
        )


def link_nodes(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the root and child row indices for nodes sorted by ``NODE_ORDER``. Leaves point to themselves."""

    def node_key(name: str) -> np.ndarray:
        return (nodes["tree_no"].to_numpy().astype(np.int64) << 32) + nodes[
            name
        ].fill_null(0).to_numpy()

    children = np.searchsorted(
        node_key("node_no"),
        np.stack([node_key("left_no"), node_key("right_no")], axis=1),
    )
    leaves = np.flatnonzero(nodes["leaf"].is_valid().to_numpy())
    children[leaves] = leaves[:, None]
    return np.flatnonzero(nodes["node_no"].to_numpy() == 0), children


def node_depths(roots: np.ndarray, children: np.ndarray) -> np.ndarray:
    """Return the depth of each linked node, with roots at depth 0."""
    depths = np.zeros(len(children), dtype=int)
    level = roots
    for depth in range(len(children)):
        depths[level] = depth
        level = np.unique(children[level[children[level, 0] != level]])
        if not len(level):
            break
    return depths

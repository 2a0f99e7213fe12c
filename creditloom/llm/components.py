"""Distributed connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from creditloom.operators.joins import lookup_join
from creditloom.workspace import checkpoint_with_count

_BYTES_PER_PARENT = 40


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its component's ``root``. Edges are pairs of 64-bit node IDs, ``a`` and ``b``.

    Each round merges every node into the lowest-ranked among itself and its neighbours, which shrinks the graph by a
    constant factor on average. Adjacency lists are never materialised, so there is no limit on node degree.
    """
    rounds = []
    edges, n_edges = checkpoint_with_count(_distinct_edges(raw_edges))
    while n_edges:
        min_rank_node = when(
            _rank("a", len(rounds)) < _rank("b", len(rounds)), col("a")
        ).otherwise(col("b"))
        parents = (
            edges.select(
                explode(array("a", "b")).alias("node"), min_rank_node.alias("leader")
            )
            .groupBy("node")
            .agg(
                min_by("leader", _rank("leader", len(rounds))).alias("leader"),
                count("*").alias("degree"),
            )
        )
        rounds.append(checkpoint_with_count(parents))
        contracted = _replace_with_parent(
            _replace_with_parent(edges, "a", *rounds[-1], "degree"),
            "b",
            *rounds[-1],
            "degree",
        )
        edges, n_edges = checkpoint_with_count(_distinct_edges(contracted))
    if not rounds:
        return edges.toDF("node", "root")
    roots, n_nodes = rounds.pop()
    for parents, _ in reversed(rounds):
        roots, n_nodes = checkpoint_with_count(
            _replace_with_parent(parents.drop("degree"), "leader", roots, n_nodes)
        )
    return roots.select("node", col("leader").alias("root"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _rank(node_col: str, round_number: int) -> Column:
    """Rank nodes by a per-round hash. Round 0 ranks by ID, so a star centred on its smallest node collapses at once."""
    return xxhash64(lit(round_number), node_col) if round_number else col(node_col)


def _replace_with_parent(
    df: DataFrame,
    name: str,
    parents: DataFrame,
    n_nodes: int,
    count_col: str | None = None,
) -> DataFrame:
    """Replace each node in column ``name`` with its parent, if it has one."""
    lookup = parents.select(
        col("node").alias(name), col("leader").alias("next"), *filter(None, [count_col])
    )
    joined = lookup_join(
        df, lookup, [name], count_col, table_bytes=n_nodes * _BYTES_PER_PARENT
    )
    return joined.withColumn(name, coalesce("next", name)).select(*df.columns)

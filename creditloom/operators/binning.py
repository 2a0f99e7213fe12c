"""Quantile binning with strictly monotonic event rates.

All candidate binnings of all features are evaluated from one scan. Spark ranks each feature's distinct values and
computes running event counts. Only values adjacent to a candidate edge are collected, a few hundred per feature at most.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count, count_if

from creditloom.operators.distribution import count_values
from creditloom.operators.ordering import OrderedRows

MAX_BINS = 20

# Features with at most this many distinct values get one bin per value.
MAX_SINGLE_VALUE_BINS = 5

MISSING_BIN = 0


class Bin(NamedTuple):
    """A non-empty bin covering values up to ``upper_edge`` (unbounded if None), or only that value if ``single``."""

    bin_no: int
    upper_edge: float | None
    events: int
    non_events: int
    single: bool = False


class _Cut(NamedTuple):
    """A bin edge with the cumulative counts of non-null rows and events at or below it."""

    edge: float | None
    rows: int
    events: int


def monotonic_bins(
    df: DataFrame, features: Sequence[str], is_event: Column
) -> dict[str, list[Bin]]:
    """Compute the bins for each numeric feature. Missing values go in bin 0, and other bins are numbered from 1.

    Uses the finest equal-frequency binning, from 20 bins down to 2, that has distinct edges, no empty bins and strictly
    monotonic event rates. Falls back to a median split if none qualifies.
    """
    if not features:
        return {}
    counts = count_values(df, features, rows=count("*"), events=count_if(is_event))
    counts = counts.selectExpr("*", "value IS NULL AS missing", "1 AS distinct")
    ordered = OrderedRows(counts, ["column_name", "missing"], ["value"])
    ranked = ordered.with_running_totals("rows", "events", "distinct")
    # The edges for k bins are a subset of those for 2k bins, so only the larger bin counts need checking.
    is_near_edge = " OR ".join(
        map(_is_near_quantile_sql, range(MAX_BINS // 2 + 1, MAX_BINS + 1))
    )
    candidates = ranked.filter(
        f"distinct_total <= {MAX_SINGLE_VALUE_BINS} OR rows_before = 0 OR {is_near_edge}"
    )

    bins = {name: [] for name in features}
    edge_rows = {name: [] for name in features}
    for row in sorted(candidates.collect(), key=lambda row: row.rows_before):
        if row.missing:
            bins[row.column_name].append(
                Bin(MISSING_BIN, None, row.events, row.rows - row.events)
            )
        else:
            edge_rows[row.column_name].append(row)
    return {name: bins[name] + _value_bins(edge_rows[name]) for name in features}


def _is_near_quantile_sql(parts: int) -> str:
    """Build a SQL predicate matching values with a rank less than 1 away from any quantile rank (n - 1) * i / parts."""
    last_rank = "greatest(rows_total - 1, 1)"
    return f"((rows_before + rows) * {parts} - 1) DIV {last_rank} > ((rows_before - 1) * {parts}) DIV {last_rank}"


def _value_bins(edge_rows: Sequence[Row]) -> list[Bin]:
    if not edge_rows or edge_rows[0].distinct_total <= MAX_SINGLE_VALUE_BINS:
        return [
            Bin(i, r.value, r.events, r.rows - r.events, single=True)
            for i, r in enumerate(edge_rows, start=1)
        ]
    for parts in range(MAX_BINS, 2, -1):
        cuts = _quantile_cuts(edge_rows, parts)
        bins = _bins_between(cuts)
        if (
            len({cut.edge for cut in cuts}) == len(cuts)
            and len(bins) == parts
            and _is_monotonic(bins)
        ):
            return bins
    return _bins_between(_quantile_cuts(edge_rows, 2))


def _quantile_cuts(edge_rows: Sequence[Row], parts: int) -> list[_Cut]:
    first_ranks = [row.rows_before for row in edge_rows]
    cuts = []
    for i in range(parts + 1):
        rank, remainder = divmod((edge_rows[0].rows_total - 1) * i, parts)
        lower, upper = (
            edge_rows[bisect_right(first_ranks, pos) - 1]
            for pos in (rank, rank + bool(remainder))
        )
        edge = lower.value + (upper.value - lower.value) * (remainder / parts)
        # With nearly equal doubles, the edge must not round to the upper value, whose rows are not counted in this cut.
        edge = min(edge, math.nextafter(upper.value, lower.value))
        cuts.append(
            _Cut(
                edge, lower.rows_before + lower.rows, lower.events_before + lower.events
            )
        )
    return cuts


def _bins_between(cuts: Sequence[_Cut]) -> list[Bin]:
    """Return the non-empty, right-closed bins between the cuts. The two outer bins are unbounded."""
    bounds = [_Cut(None, 0, 0), *cuts[1:-1], cuts[-1]._replace(edge=None)]
    return [
        Bin(
            bin_no,
            high.edge,
            high.events - low.events,
            high.rows - high.events - (low.rows - low.events),
        )
        for bin_no, (low, high) in enumerate(pairwise(bounds), start=1)
        if high.rows > low.rows
    ]


def _is_monotonic(bins: Sequence[Bin]) -> bool:
    rate_pairs = list(
        pairwise(Fraction(bin_.events, bin_.events + bin_.non_events) for bin_ in bins)
    )
    return all(a < b for a, b in rate_pairs) or all(a > b for a, b in rate_pairs)

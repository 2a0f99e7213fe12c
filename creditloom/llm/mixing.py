"""Mix data sources according to target weights that vary over the course of training.

A source's *schedule* is an array of weights at evenly spaced times from the start of training (0) to the end (1),
linearly interpolated. Its integral is the source's overall weight, and the integral up to a given time is the share of
tokens due by then. Each source's documents are read in seeded random order, and a document's position is the time at
which its middle token is due. Sorting by position interleaves the sources according to their schedules.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    element_at,
    expr,
    first,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    posexplode,
    raise_error,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from creditloom.columns import column
from creditloom.llm.frames import field, pack, unpack
from creditloom.operators.joins import broadcast_if_small, lookup_join
from creditloom.operators.ordering import OrderedRows
from creditloom.workspace import checkpoint


def cycle_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]], source_column: str = "source"
) -> DataFrame:
    """Assign ``schedules`` round-robin to the distinct sources in ascending order, nulls last."""
    sources = docs.select(column(source_column).alias("name")).distinct()
    sources = sources.select(
        "name", _source_key(col("name")).alias("source"), lit(1).alias("sources")
    )
    ranked = OrderedRows(sources, [], ["source"]).with_running_totals("sources")
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule = get(schedule_array, (col("sources_before") % len(schedules)).cast("int"))
    return ranked.select(col("name").alias(source_column), schedule.alias("schedule"))


def assign_positions(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 42,
    identity: Sequence[str] = ("doc_id",),
    source_column: str = "source",
    size_column: str = "size",
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and ``positions`` (the times at which the document is sampled).

    ``schedules`` contains the source column and ``schedule``. A total of ``budget`` times the corpus size is allocated
    to sources in proportion to their overall weights. Each source is capped at ``max_epochs`` times its size, and any
    excess is redistributed to the others. Documents are never split, so each source ends within half a document of its
    target. Every epoch uses the same order, derived from ``seed``, the size and the ``identity`` columns, which keeps
    repeats as far apart as possible.

    Null is treated as a regular source. Sources without a schedule and documents with a null, zero or negative size
    are never sampled. Duplicate rows count as separate documents, and there is no size limit. Empty input returns no
    rows. Result columns overwrite input columns of the same name.
    """
    packed = pack(
        docs,
        source=_source_key(column(source_column)),
        size=greatest(column(size_column).cast("long"), lit(0)),
        draw=shiftrightunsigned(
            xxhash64(lit(seed), *map(column, [*identity, size_column])), 1
        ),
    )
    # Split a source of n documents into sqrt(n) buckets ("stretch") to keep both bucket size and bucket count small.
    doc_counts = packed.groupBy("source").agg(count("*").alias("documents"))
    bucket = floor(col("draw") / 2.0**63 * sqrt("documents"))
    packed = (
        lookup_join(packed, doc_counts, ["source"], "documents")
        .withColumn("stretch", bucket)
        .drop("documents")
    )
    buckets = checkpoint(
        packed.groupBy("source", "stretch").agg(F.sum("size").alias("size"))
    )
    sources = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        sources.join(_integrate_schedules(schedules, source_column), "source", "left"),
        budget,
        max_epochs,
    )
    buckets = buckets.select(
        "source",
        "stretch",
        _cumulative_size_before(["source"], ["stretch"]).alias("stretch_offset"),
    )
    with_offsets = packed.join(
        broadcast_if_small(buckets.join(sources, "source")), ["source", "stretch"]
    ).withColumn(
        "offset",
        col("stretch_offset")
        + _cumulative_size_before(["source", "stretch"], ["draw", "size"]),
    )
    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("offset") + col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint <= col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_midpoints, lambda midpoint: _invert_schedule(midpoint / col("target"))
    )
    return unpack(
        with_offsets,
        {
            "source_size": col("source_size"),
            "target": col("target"),
            "positions": positions,
        },
    )


def explode_in_training_order(
    scheduled_docs: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Explode ``positions`` into one row per occurrence, with ``epoch`` and ``position``, globally sorted by position.

    Ties are broken by id.
    """
    exploded = pack(scheduled_docs).select(
        "*", posexplode(field("positions")).alias("epoch", "position")
    )
    exploded = unpack(
        exploded, {"epoch": col("epoch"), "position": col("position")}
    ).drop("positions")
    return exploded.orderBy("position", column(id_column))


def _source_key(source: Column) -> Column:
    """Build a non-null string key that sorts by source, nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _cumulative_size_before(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(running_window) - col("size")


def _integrate_schedules(schedules: DataFrame, source_column: str) -> DataFrame:
    """Return each source's ``knots``, the cumulative ``areas`` under its schedule, and its overall ``weight``."""
    schedules = schedules.groupBy(
        _source_key(column(source_column)).alias("source")
    ).agg(
        first(col("schedule").cast("array<double>")).alias("knots"),
        count("*").alias("given"),
    )
    is_valid = expr("given = 1 AND size(knots) > 0") & forall(
        "knots", lambda knot: (knot >= 0) & (knot < math.inf)
    )
    knots = when(
        is_valid, expr("IF(size(knots) = 1, concat(knots, knots), knots)")
    ).otherwise(
        raise_error(
            "Each source takes one schedule of finite weights that are not negative."
        )
    )
    areas_sql = """
        aggregate(sequence(1, size(knots) - 1), array(0D),
                  (areas, i) -> array_append(areas, areas[i - 1] + (knots[i - 1] + knots[i]) / 2 / (size(knots) - 1)))
    """
    integrated = schedules.select("source", knots.alias("knots")).withColumn(
        "areas", expr(areas_sql)
    )
    return integrated.withColumn("weight", element_at("areas", -1))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target``: the source's weight times a common rate, limited to its cap (water-filling).

    Sources reach their caps in order of cap-to-weight ratio. Each source yields a candidate rate by assuming that all
    earlier sources are capped and splitting the remaining budget among the rest. No candidate exceeds the true rate
    and one equals it, so the maximum is used.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and at least one epoch must be allowed."
        )
    sources = sources.fillna({"weight": 0.0}).withColumn(
        "cap", col("source_size") * float(max_epochs)
    )
    ordered = OrderedRows(
        sources.withColumn("full_at", expr("try_divide(-weight, cap)")),
        [],
        ["full_at", "source"],
    )
    remaining_budget = col("cap_total") / max_epochs * budget - col("cap_before")
    rate = F.max(
        try_divide(
            remaining_budget, expr("greatest(weight_total - weight_before, weight)")
        )
    )
    rate = (
        ordered.with_running_totals("cap", "weight")
        .filter("weight > 0")
        .agg(rate)
        .first()[0]
        or 0.0
    )
    target = least("cap", col("weight") * rate)
    return ordered.unordered.select(
        "source", "source_size", "knots", "areas", target.alias("target")
    )


def _invert_schedule(fraction: Column) -> Column:
    """Return the time at which the schedule reaches ``fraction`` of its target, solving a quadratic on one segment."""
    knots, areas = col("knots"), col("areas")
    n_segments = size(knots) - 1
    target_area = fraction * element_at(areas, -1)
    segment = size(
        F.filter(F.slice(areas, 2, n_segments - 1), lambda area: area < target_area)
    )
    start_weight = get(knots, segment)
    end_weight = get(knots, segment + 1)
    remaining_area = (target_area - get(areas, segment)) * n_segments
    weight_at_root = sqrt(
        greatest(
            start_weight * start_weight
            + 2 * (end_weight - start_weight) * remaining_area,
            lit(0.0),
        )
    )
    return least(
        (segment + 2 * remaining_area / (start_weight + weight_at_root)) / n_segments,
        lit(1.0),
    )

"""Running totals in sort order over groups of any size.

A window over a whole group puts that group in one task. Here the rows are split into range partitions of similar
size, each partition is windowed independently, and only groups that span a partition boundary exchange subtotals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from creditloom.workspace import (
    MAX_ROWS_PER_TASK,
    checkpoint,
    checkpoint_with_count,
    compute_task_count,
)

_RANGE = "_range"


def assign_range_ids(
    rows: DataFrame, order_cols: Sequence[str], num_ranges: int, output_col: str
) -> DataFrame:
    """Range-partition the rows into roughly equal parts by ``order_cols`` and add the partition ID as a column.

    Spark samples the boundaries, so the result is checkpointed: recomputing it would produce different partitions.
    """
    return checkpoint(
        rows.repartitionByRange(num_ranges, *order_cols).withColumn(
            output_col, spark_partition_id()
        )
    )


class OrderedRows:
    """Rows grouped by ``group_cols`` and sorted ascending by ``order_cols``, which should be unique within a group.

    The input is computed once and exposed as ``unordered``. Its row count, taken in the same pass, sets the number of
    range partitions, of up to about ``max_rows`` each. A table small enough for one task is not range-partitioned.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        max_rows: int = MAX_ROWS_PER_TASK,
    ):
        self._groups = list(group_cols)
        self._order = list(order_cols)
        self._rows, row_count = checkpoint_with_count(rows.withColumn(_RANGE, lit(0)))
        self.unordered = self._rows.drop(_RANGE)
        self._ranges = compute_task_count(rows.sparkSession, row_count, max_rows)
        if self._ranges > 1:
            self._rows = assign_range_ids(
                self.unordered, [*group_cols, *order_cols], self._ranges, _RANGE
            )
        self._piece = Window.partitionBy(*group_cols, _RANGE).orderBy(*order_cols)
        self._pieces = Window.partitionBy(*group_cols).orderBy(_RANGE)

    def with_running_totals(
        self, *weights: str, extending: DataFrame | None = None
    ) -> DataFrame:
        """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total``, the group total.

        To sum a column derived from :meth:`with_neighbours`, pass that DataFrame as ``extending``.
        """
        subtotals = {weight: F.sum(weight) for weight in weights}
        within, across, combined = {}, {}, {}
        for weight, subtotal in subtotals.items():
            before_col = f"{weight}_before"
            total_col = f"{weight}_total"
            within[before_col] = coalesce(
                subtotal.over(_preceding_frame(self._piece)), lit(0)
            )
            within[total_col] = subtotal.over(_unbounded_frame(self._piece))
            across[f"_{before_col}"] = subtotal.over(_preceding_frame(self._pieces))
            across[f"_{total_col}"] = subtotal.over(_unbounded_frame(self._pieces))
            combined[before_col] = expr(f"{before_col} + coalesce(_{before_col}, 0)")
            combined[total_col] = expr(f"coalesce(_{total_col}, {total_col})")
        return self._window(extending, within, subtotals, across, combined)

    def with_neighbours(self, *columns: str) -> DataFrame:
        """Add ``previous`` and ``next``: structs with the lag and lead of ``columns``, null at group boundaries."""
        value = struct(*columns)
        sort_key = struct(*self._order)
        return self._window(
            None,
            within={
                "previous": lag(value).over(self._piece),
                "next": lead(value).over(self._piece),
            },
            subtotals={
                "_last": max_by(value, sort_key),
                "_first": min_by(value, sort_key),
            },
            across={
                "_previous": lag("_last").over(self._pieces),
                "_next": lead("_first").over(self._pieces),
            },
            combined={
                "previous": coalesce("previous", "_previous"),
                "next": coalesce("next", "_next"),
            },
        )

    def _window(
        self,
        extending: DataFrame | None,
        within: Mapping[str, Column],
        subtotals: Mapping[str, Column],
        across: Mapping[str, Column],
        combined: Mapping[str, Column],
    ) -> DataFrame:
        """Apply window functions per group and range, then adjust them with the group's subtotals across ranges."""
        df = self._rows if extending is None else extending
        if self._ranges == 1:
            return df.withColumns(dict(within))
        partitioned_df = (
            df.repartitionById(self._ranges, _RANGE) if extending is None else df
        )
        # Only the first and the last group of a range can cross a boundary: at most two rows per range are broadcast.
        boundary_df = (
            df.groupBy(_RANGE, *self._groups)
            .agg(*(value.alias(name) for name, value in subtotals.items()))
            .withColumns(
                {**across, "_pieces": count("*").over(_unbounded_frame(self._pieces))}
            )
            .filter("_pieces > 1")
            .select(struct(_RANGE, *self._groups).alias("_piece"), *across)
        )
        join_condition = struct(_RANGE, *self._groups) == col("_piece")
        joined_df = partitioned_df.withColumns(dict(within)).join(
            broadcast(boundary_df), join_condition, "left"
        )
        return joined_df.withColumns(dict(combined)).drop("_piece", *across)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

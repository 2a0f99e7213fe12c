"""Population stability index (PSI), which measures drift between a model's training data and recent data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, log, when

from creditloom.columns import column
from creditloom.functions.numbers import as_double
from creditloom.operators.categories import count_categories
from creditloom.operators.distribution import Distribution
from creditloom.sources.tables import local_table
from creditloom.workspace import checkpoint_with_metrics

# Lower bound on bin proportions, which keeps the PSI finite when a bin is empty in one dataset.
MIN_SHARE = 0.0001


def compute_psi(
    baseline: DataFrame,
    recent: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    bins: int = 10,
) -> DataFrame:
    """Return each feature's ``psi``, non-empty ``bins`` count and ``unseen_rows`` (recent rows in empty baseline bins).

    Numeric features use right-closed bins at the baseline quantiles, and categorical features use one bin per value.
    Missing values get a separate bin. As a rule of thumb, a PSI below 0.1 is stable and above 0.25 warrants retraining.
    """
    features = [*numeric, *categorical]
    edges = Distribution.of(baseline, numeric).cut_points(bins) if numeric else {}
    bin_cols = [
        *(_bin_index(name, edges[name]).alias(name) for name in numeric),
        *map(column, categorical),
    ]
    binned = baseline.select(*bin_cols, lit(False).alias("_is_recent")).union(
        recent.select(*bin_cols, lit(True))
    )
    counts = count_categories(
        binned,
        features,
        before=count_if(~col("_is_recent")),
        now=count_if("_is_recent"),
    )
    counts, totals = checkpoint_with_metrics(
        counts, before=F.sum("before"), now=F.sum("now")
    )
    # The totals count each row once per feature, so multiply by the number of features.
    shares = (
        col(period) * len(features) / (totals[period] or 1)
        for period in ("before", "now")
    )
    expected, actual = (greatest(share, lit(MIN_SHARE)) for share in shares)
    psi_df = counts.groupBy(col("column_name").alias("feature")).agg(
        count("*").alias("bins"),
        F.sum((actual - expected) * log(actual / expected)).alias("psi"),
        expr("sum(IF(before = 0, now, 0)) AS unseen_rows"),
    )
    return (
        local_table(baseline.sparkSession, zip(features), "feature string")
        .join(psi_df, "feature", "left")
        .fillna(0)
    )


def _bin_index(name: str, edges: Sequence[float]) -> Column:
    return when(
        as_double(name).isNotNull(),
        sum(((as_double(name) > edge).cast("int") for edge in edges), lit(0)),
    )

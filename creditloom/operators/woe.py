"""Weight of Evidence (WoE) encoding and Information Value (IV).

A bin's WoE is ln(e / g), where e is its share of all events and g its share of all non-events, or 0 if either is 0.
A feature's IV is the sum of (e - g) * WoE over its bins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from creditloom.columns import (
    LABEL,
    column,
    is_numeric,
    numeric_columns,
    require_columns,
)
from creditloom.functions.numbers import number_sql, sql_double
from creditloom.operators.binning import MISSING_BIN, Bin, monotonic_bins
from creditloom.operators.categories import count_categories, join_category_table
from creditloom.operators.joins import bytes_per_row
from creditloom.operators.metrics import binary_class_sizes
from creditloom.sources import files
from creditloom.sources.tables import local_table, save_table
from creditloom.workspace import checkpoint_with_metrics, run_concurrently

# By convention a feature below this Information Value has no predictive power.
MIN_INFORMATION_VALUE = 0.02

_BIN_SCHEMA = "feature string, bin_no int, upper_edge double, events bigint, non_events bigint, woe double"
_CATEGORY_SCHEMA = "feature string, category string, events bigint, non_events bigint, event_rate double, woe double, iv_term double"


class FeatureStrength(NamedTuple):
    """Predictive power of a feature. ``kind`` is either "numeric" or "category"."""

    feature: str
    kind: str
    bins: int
    information_value: float


class _CategorySummary(NamedTuple):
    categories: int
    table_bytes: int
    information_value: float


@dataclass(frozen=True)
class _WoeState:
    """Fitted encoder state. Bins fit on the driver; categories may have high cardinality, so they stay distributed."""

    events: int
    non_events: int
    bins: dict[str, list[Bin]]
    categories: DataFrame
    category_summaries: dict[str, _CategorySummary]

    def shares(self, bin_: Bin) -> tuple[float, float]:
        return bin_.events / self.events, bin_.non_events / self.non_events

    def woe(self, bin_: Bin) -> float:
        event_share, non_event_share = self.shares(bin_)
        return (
            math.log(event_share / non_event_share)
            if event_share and non_event_share
            else 0.0
        )

    def iv_term(self, bin_: Bin) -> float:
        event_share, non_event_share = self.shares(bin_)
        return abs((event_share - non_event_share) * self.woe(bin_))


class WoeEncoder:
    """Encodes features as the Weight of Evidence of their bin or category.

    Numeric features use monotonic bins and all others use one bin per value. Missing values get a separate bin.
    ``features`` defaults to all numeric columns except the label. The event class is the larger of the two labels.
    """

    def __init__(self, label: str = LABEL, features: Sequence[str] | None = None):
        self.label = label
        self._chosen = None if features is None else list(features)
        self._learned: _WoeState | None = None

    def fit(self, df: DataFrame, classes: tuple | None = None) -> WoeEncoder:
        """Fit the encoder on the labelled rows. Raises ValueError unless exactly two classes are present.

        Passing ``classes`` as (non-event, event) skips the scan that infers them; rows with other labels are ignored.
        """
        features = (
            numeric_columns(df, exclude=[self.label])
            if self._chosen is None
            else self._chosen
        )
        require_columns(df, [*features, self.label])
        if not features:
            raise ValueError("There is no feature to encode.")
        non_event, event = classes or binary_class_sizes(df, self.label)
        labelled = df.filter(column(self.label).isin(non_event, event))
        is_event = column(self.label) == event
        numeric = [name for name in features if is_numeric(df, name)]
        categorical = [name for name in features if name not in numeric]
        steps = (
            partial(monotonic_bins, labelled, numeric, is_event),
            partial(_count_classes, labelled, categorical, is_event),
        )
        bins, (counts, class_sizes) = run_concurrently(df.sparkSession, steps)
        if numeric:
            feature_bins = bins[numeric[0]]
            class_sizes = sum(bin_.events for bin_ in feature_bins), sum(
                bin_.non_events for bin_ in feature_bins
            )
        if not all(class_sizes):
            raise ValueError(
                f"The target {self.label} must be binary: both {non_event} and {event} have to occur."
            )
        self._learned = _WoeState(
            *class_sizes,
            bins,
            *_compute_category_woe(counts, categorical, *class_sizes),
        )
        return self

    def transform(
        self, df: DataFrame, features: Sequence[str] | None = None
    ) -> DataFrame:
        """Replace ``features`` (default: all fitted features) with their WoE. Values with no fitted bin map to 0."""
        state = self._evidence
        features = self.features if features is None else features
        require_columns(df, features)
        encoded, woe_cols = df, {}
        for i, name in enumerate(features):
            if name in state.bins:
                woe_cols[name] = self._binned_woe(name)
                continue
            size_bytes = state.category_summaries[name].table_bytes
            lookup_df = state.categories.filter(col("feature") == name).selectExpr(
                "category", f"woe AS _woe{i}"
            )
            encoded = join_category_table(
                encoded, name, lookup_df, size_bytes, source=df
            )
            woe_cols[name] = expr(f"coalesce(_woe{i}, 0)")
        return (
            encoded.withColumns(woe_cols).select(*map(column, df.columns))
            if features
            else df
        )

    def fit_transform(self, df: DataFrame, classes: tuple | None = None) -> DataFrame:
        """Fit on ``df`` and encode it."""
        return self.fit(df, classes).transform(df)

    @property
    def features(self) -> list[str]:
        """The fitted feature names, with numeric features first."""
        return [*self._evidence.bins, *self._evidence.category_summaries]

    @property
    def class_sizes(self) -> tuple[int, int]:
        """The event and non-event counts in the training data."""
        return self._evidence.events, self._evidence.non_events

    def bin_table(self) -> DataFrame:
        """Return one row per non-empty bin of each numeric feature."""
        state = self._evidence
        rows = [
            (
                name,
                bin_.bin_no,
                bin_.upper_edge,
                bin_.events,
                bin_.non_events,
                state.woe(bin_),
            )
            for name, bins in state.bins.items()
            for bin_ in bins
        ]
        return local_table(state.categories.sparkSession, rows, _BIN_SCHEMA)

    def category_table(self) -> DataFrame:
        """Return one row per value of each categorical feature, including null."""
        return self._evidence.categories

    def strengths(self) -> list[FeatureStrength]:
        """Return feature strengths sorted by descending Information Value (to nine decimals), then by name."""
        state = self._evidence
        strengths = [
            FeatureStrength(
                name, "numeric", len(bins), math.fsum(map(state.iv_term, bins))
            )
            for name, bins in state.bins.items()
        ]
        strengths += [
            FeatureStrength(
                name, "category", summary.categories, summary.information_value
            )
            for name, summary in state.category_summaries.items()
        ]
        return sorted(
            strengths,
            key=lambda strength: (
                -round(strength.information_value, 9),
                strength.feature,
            ),
        )

    def save(self, path: str) -> None:
        """Write the category table, then a manifest with the bins. The encoder is loadable once the manifest exists."""
        state = self._evidence
        if state.category_summaries:
            save_table(state.categories, f"{path}/categories")
        manifest = {
            "label": self.label,
            "events": state.events,
            "non_events": state.non_events,
            "bins": {
                name: [bin_._asdict() for bin_ in bins]
                for name, bins in state.bins.items()
            },
            "categories": {
                name: summary._asdict()
                for name, summary in state.category_summaries.items()
            },
        }
        files.write_json(
            state.categories.sparkSession, f"{path}/manifest.json", manifest
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WoeEncoder:
        """Load a fitted encoder from ``path``."""
        manifest = files.read_json(spark, f"{path}/manifest.json")
        bins = {
            name: [Bin(**fields) for fields in bins]
            for name, bins in manifest["bins"].items()
        }
        summaries = {
            name: _CategorySummary(**summary)
            for name, summary in manifest["categories"].items()
        }
        if summaries:
            categories = spark.read.schema(_CATEGORY_SCHEMA).parquet(
                f"{path}/categories"
            )
        else:
            categories = local_table(spark, [], _CATEGORY_SCHEMA)
        encoder = cls(manifest["label"], [*bins, *summaries])
        encoder._learned = _WoeState(
            manifest["events"], manifest["non_events"], bins, categories, summaries
        )
        return encoder

    @property
    def _evidence(self) -> _WoeState:
        if self._learned is None:
            raise RuntimeError(
                "Call fit, or load a saved encoder, before using this WoeEncoder."
            )
        return self._learned

    def _binned_woe(self, name: str) -> Column:
        value = number_sql(name)
        missing_woe = 0.0
        cases = []
        for bin_ in self._evidence.bins[name]:
            woe = self._evidence.woe(bin_)
            if bin_.bin_no == MISSING_BIN:
                missing_woe = woe
            else:
                edge = math.inf if bin_.upper_edge is None else bin_.upper_edge
                cases.append(
                    f"WHEN {value} {'=' if bin_.single else '<='} {sql_double(edge)} THEN {sql_double(woe)}"
                )
        return expr(
            f"CASE WHEN {value} IS NULL THEN {sql_double(missing_woe)} {' '.join(cases)} ELSE 0 END"
        )


def _count_classes(
    df: DataFrame, features: Sequence[str], is_event: Column
) -> tuple[DataFrame, tuple[int, int]]:
    """Count events and non-events per category and in total."""
    if not features:
        return local_table(df.sparkSession, [], _CATEGORY_SCHEMA), (0, 0)
    counts = count_categories(
        df, features, events=count_if(is_event), non_events=count_if(~is_event)
    )
    totals = {
        name: expr(f"coalesce(sum({name}), 0) DIV {len(features)}")
        for name in ("events", "non_events")
    }
    counts, observed_metrics = checkpoint_with_metrics(
        counts.withColumnRenamed("column_name", "feature"), **totals
    )
    return counts, (observed_metrics["events"], observed_metrics["non_events"])


def _compute_category_woe(
    counts: DataFrame, features: Sequence[str], events: int, non_events: int
) -> tuple[DataFrame, dict[str, _CategorySummary]]:
    """Return the WoE table for the categorical features, along with each feature's size and Information Value."""
    if not features:
        return counts, {}
    event_share = f"(events / {events})"
    non_event_share = f"(non_events / {non_events})"
    woe_df = counts.selectExpr(
        "*",
        "events / (events + non_events) AS event_rate",
        f"IF(events > 0 AND non_events > 0, ln({event_share} / {non_event_share}), 0) AS woe",
    ).withColumn("iv_term", expr(f"abs(({event_share} - {non_event_share}) * woe)"))
    rows = (
        woe_df.groupBy("feature")
        .agg(count("*"), F.sum(bytes_per_row(counts)), F.sum("iv_term"))
        .collect()
    )
    summaries = {name: _CategorySummary(*summary) for name, *summary in rows}
    return woe_df, {name: summaries[name] for name in features}

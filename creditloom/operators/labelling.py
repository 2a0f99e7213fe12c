"""Proxy credit risk labels for data without recorded defaults: cluster customers on RFM and flag the least engaged."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, lit, when

from creditloom.columns import LABEL
from creditloom.functions.numbers import sql_double
from creditloom.operators import kmeans
from creditloom.operators.kmeans import Clustering
from creditloom.operators.rfm import RFM_COLUMNS, compute_rfm
from creditloom.workspace import checkpoint_with_metrics, compute_task_count

STANDARD_COLUMNS = tuple(f"z_{name}" for name in RFM_COLUMNS)


class ClusterProfile(NamedTuple):
    """Summary of a non-empty cluster: its size, its unscaled means over customers, and its label."""

    cluster: int
    customers: int
    payments: int
    mean_recency: float
    mean_frequency: float
    mean_monetary: float
    engagement: float
    is_high_risk: int


@dataclass(frozen=True)
class RiskLabels:
    """Customers with their ``cluster`` and label, a profile of each non-empty cluster, and the high-risk cluster ID."""

    customers: DataFrame
    clusters: Sequence[ClusterProfile]
    high_risk_cluster: int | None

    def report(self) -> dict[str, Any]:
        """Return the cluster profiles, the high-risk cluster ID, and customer and payment counts per label."""
        label_counts = {
            label: {
                "customers": sum(
                    profile.customers
                    for profile in self.clusters
                    if profile.is_high_risk == label
                ),
                "payments": sum(
                    profile.payments
                    for profile in self.clusters
                    if profile.is_high_risk == label
                ),
            }
            for label in (0, 1)
        }
        clusters = [profile._asdict() for profile in self.clusters]
        return {
            "high_risk_cluster": self.high_risk_cluster,
            "clusters": clusters,
            "label_counts": label_counts,
        }


class StandardisedCustomers:
    """Customer RFM features, standardised by their means and population standard deviations.

    Customers with a null recency are excluded from fitting and get a null cluster.
    """

    def __init__(self, rfm_df: DataFrame):
        metric_exprs = {"points": count("recency")}
        for name in RFM_COLUMNS:
            value = f"nvl2(recency, double({name}), NULL)"
            has_variance = f"min({value}) < max({value})"
            metric_exprs[f"mean_{name}"] = expr(
                f"IF({has_variance}, avg({value}), coalesce(min({value}), 0))"
            )
            metric_exprs[f"scale_{name}"] = expr(
                f"IF({has_variance}, stddev_pop({value}), 1)"
            )
        rfm_df, metrics = checkpoint_with_metrics(rfm_df, **metric_exprs)
        self._count = metrics["points"]
        self._mean = np.array([metrics[f"mean_{name}"] for name in RFM_COLUMNS])
        self._scale = np.array(
            [metrics[f"scale_{name}"] or 1.0 for name in RFM_COLUMNS]
        )
        z_score_exprs = (
            f"({name} - {sql_double(mean)}) / {sql_double(scale)} AS z_{name}"
            for name, mean, scale in zip(RFM_COLUMNS, self._mean, self._scale)
        )
        self._customers = rfm_df.selectExpr("*", *z_score_exprs)

    def to_standard(self, centres: Sequence[Sequence[float]]) -> np.ndarray:
        """Convert centres from raw units (days, payment count, amount) to z-scores."""
        return (np.array(centres, dtype=float) - self._mean) / self._scale

    def to_raw(self, centres: np.ndarray) -> np.ndarray:
        """Convert centres from z-scores to raw units (days, payment count, amount)."""
        return centres * self._scale + self._mean

    def cluster(self, k_values: Sequence[int], seed: int) -> list[Clustering]:
        """Run seeded k-means for each value of k."""
        with self._cached_points() as points_df:
            return kmeans.cluster_seeded(points_df, STANDARD_COLUMNS, k_values, seed)

    def recluster(self, centres: np.ndarray) -> Clustering:
        """Warm-start k-means from the standardised centres of an earlier run."""
        with self._cached_points() as points_df:
            return kmeans.cluster_from_centres(points_df, STANDARD_COLUMNS, centres)

    def assign(self, centres: np.ndarray) -> DataFrame:
        """Return all customers with their standardised features and the ``cluster`` of the nearest centre."""
        cluster_id = kmeans.nearest_centre(STANDARD_COLUMNS, centres)
        return self._customers.withColumn(
            "cluster", when(isnotnull("recency"), cluster_id)
        )

    @contextmanager
    def _cached_points(self) -> Iterator[DataFrame]:
        points_df = self._customers.filter("recency IS NOT NULL").select(
            *STANDARD_COLUMNS
        )
        points_df = points_df.coalesce(
            compute_task_count(points_df.sparkSession, self._count)
        ).persist()
        try:
            yield points_df
        finally:
            points_df.unpersist()


def flag_least_engaged(clustered_df: DataFrame) -> RiskLabels:
    """Label the cluster with the lowest engagement as high risk, breaking ties by lowest cluster ID.

    Engagement is the average of a cluster's mean frequency and mean monetary value, both unscaled.
    """
    engagement = expr("(avg(frequency) + avg(monetary)) / 2 AS engagement")
    cluster_stats = (
        clustered_df.filter("recency IS NOT NULL")
        .groupBy("cluster")
        .agg(count("*"), F.sum("frequency"), *map(avg, RFM_COLUMNS), engagement)
        .collect()
    )
    _, high_risk_cluster = min(
        ((row.engagement, row.cluster) for row in cluster_stats), default=(None, None)
    )
    return RiskLabels(
        customers=clustered_df.withColumn(
            LABEL, (col("cluster") == lit(high_risk_cluster)).cast("int")
        ),
        clusters=[
            ClusterProfile(*row, int(row.cluster == high_risk_cluster))
            for row in sorted(cluster_stats)
        ],
        high_risk_cluster=high_risk_cluster,
    )


def label_customers(
    payments_df: DataFrame,
    snapshot: datetime | str | None = None,
    num_clusters: int = 3,
    seed: int = 42,
) -> RiskLabels:
    """Label customers from their payments: compute RFM, standardise, run k-means and flag the high-risk cluster."""
    customers = StandardisedCustomers(compute_rfm(payments_df, snapshot))
    [run] = customers.cluster([num_clusters], seed)
    return flag_least_engaged(customers.assign(run.anchors))

"""Proxy risk labelling jobs: compute recency, frequency and monetary value (RFM), cluster, and flag high risk."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom.columns import CUSTOMER_ID, ID_COLUMNS, LABEL
from creditloom.operators.distribution import Distribution
from creditloom.operators.features import FEATURE_TABLE_TYPES, build_feature_table
from creditloom.operators.joins import lookup_join
from creditloom.operators.labelling import (
    STANDARD_COLUMNS,
    StandardisedCustomers,
    flag_least_engaged,
    label_customers,
)
from creditloom.operators.rfm import RFM_COLUMNS, compute_rfm
from creditloom.plans.inputs import read_payments
from creditloom.sources.csv import load_saved_csv, save_csv, write_csv
from creditloom.sources.files import read_json, write_json
from creditloom.sources.tables import local_table, read_table, to_ddl
from creditloom.workspace import run_concurrently, output_folder

# Centres of the highly active, regular and lapsed segments, as (recency in days, frequency, monetary value).
SEGMENT_CENTRES = ((10, 50, 300_000), (60, 12, 60_000), (240, 4, 15_000))

REVIEW_SNAPSHOT = datetime(2025, 6, 1, 12, tzinfo=UTC)

Centres = Sequence[Sequence[float]]


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM as of 24 hours after the latest payment."""
    return compute_rfm(read_table(spark, data_dir, "payments"))


def rfm_at_snapshot(
    spark: SparkSession, data_dir: str, snapshot: datetime | str = REVIEW_SNAPSHOT
) -> DataFrame:
    """Compute each customer's RFM as of a fixed snapshot, given as a datetime or an ISO 8601 string."""
    return compute_rfm(read_table(spark, data_dir, "payments"), snapshot).drop(
        "snapshot"
    )


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for recency, frequency and monetary value across customers."""
    summary = Distribution.of(rfm_metrics(spark, data_dir), RFM_COLUMNS).summary()
    return summary.withColumnRenamed("column_name", "metric").drop(
        "row_count", "skew", "kurtosis"
    )


def cluster_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Each customer's standardised RFM and k-means cluster. Writes the clusters' sizes to ``cluster_sizes.json``."""
    standardised = StandardisedCustomers(rfm_metrics(spark, data_dir))
    [run] = standardised.cluster([clusters], seed)
    folder = output_folder(spark, "cluster_customers", output_dir)
    write_json(
        spark, f"{folder}/cluster_sizes.json", dict(enumerate(run.sizes.tolist()))
    )
    return (
        standardised.assign(run.anchors)
        .filter("recency IS NOT NULL")
        .select(CUSTOMER_ID, *STANDARD_COLUMNS, "cluster")
    )


def cluster_from_centres(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    centres: Centres | str = SEGMENT_CENTRES,
) -> DataFrame:
    """Refresh clusters and labels, warm-starting k-means from previous centres to keep cluster IDs stable.

    Writes the final centres in raw units to ``centres.json``; pass that path as ``centres`` on the next run.
    """
    centres = read_json(spark, centres) if isinstance(centres, str) else centres
    standardised = StandardisedCustomers(rfm_metrics(spark, data_dir))
    run = standardised.recluster(standardised.to_standard(centres))
    folder = output_folder(spark, "cluster_from_centres", output_dir)
    write_json(
        spark, f"{folder}/centres.json", standardised.to_raw(run.centres).tolist()
    )
    labelled = flag_least_engaged(standardised.assign(run.centres)).customers.filter(
        "recency IS NOT NULL"
    )
    return labelled.select(
        CUSTOMER_ID, "cluster", LABEL, lit(run.iterations).alias("rounds")
    )


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    cluster_counts: Sequence[int] = (2, 3, 4, 5, 6),
    seed: int = 42,
) -> DataFrame:
    """Return each cluster's size, mean and within-cluster sum of squares for every k in ``cluster_counts``."""
    runs = StandardisedCustomers(rfm_metrics(spark, data_dir)).cluster(
        cluster_counts, seed
    )
    cluster_stats = [
        (k, cluster, int(size), *run.centres[cluster], run.within_ss[cluster])
        for k, run in zip(cluster_counts, runs)
        for cluster, size in enumerate(run.sizes)
        if size
    ]
    means_ddl = ", ".join(f"{name} double" for name in STANDARD_COLUMNS)
    return local_table(
        spark,
        cluster_stats,
        f"k int, cluster int, customers bigint, {means_ddl}, within_ss double",
    )


def cluster_risk_profile(
    spark: SparkSession, data_dir: str, centres: Centres = SEGMENT_CENTRES
) -> DataFrame:
    """Assign customers to fixed segments, profile each segment, and flag the least engaged one as high risk."""
    standardised = StandardisedCustomers(rfm_metrics(spark, data_dir))
    labels = flag_least_engaged(standardised.assign(standardised.to_standard(centres)))
    means_ddl = ", ".join(f"mean_{name} double" for name in RFM_COLUMNS)
    schema = f"cluster int, customers bigint, payments bigint, {means_ddl}, engagement double, {LABEL} int"
    return local_table(spark, labels.clusters, schema).drop("payments")


def assign_high_risk(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 3,
    seed: int = 42,
    snapshot: datetime | str | None = None,
    csv: str | None = None,
) -> DataFrame:
    """Return each customer's RFM, cluster and proxy label, for plotting or review before training.

    See :func:`proxy_target` for ``snapshot`` and ``csv``.
    """
    labels = label_customers(
        read_payments(spark, data_dir, csv), snapshot, clusters, seed
    )
    return labels.customers.select(CUSTOMER_ID, *RFM_COLUMNS, "cluster", LABEL)


def proxy_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_features: str | None = None,
    clusters: int = 3,
    seed: int = 42,
    snapshot: datetime | str | None = None,
    csv: str | None = None,
) -> DataFrame:
    """Label every payment by its customer's cluster, and return it with that customer's RFM.

    Payments are read from the CSV file or folder ``csv``, if given. Recency is measured up to ``snapshot``, which
    defaults to a day after the latest payment. The label is joined to the CSV feature table at ``saved_features``; if
    no path is given, the feature table is built first. Writes the result as CSV to ``labelled``, and cluster sizes and
    label counts to ``report.json``.
    """
    folder = output_folder(spark, "proxy_target", output_dir)
    payments = read_payments(spark, data_dir, csv)

    def get_features() -> DataFrame:
        if saved_features is None:
            return save_csv(build_feature_table(payments), f"{folder}/features")
        return load_saved_csv(spark, saved_features, to_ddl(FEATURE_TABLE_TYPES))

    labels, features = run_concurrently(
        spark,
        [lambda: label_customers(payments, snapshot, clusters, seed), get_features],
    )
    write_json(spark, f"{folder}/report.json", labels.report())
    customers = labels.customers.select(CUSTOMER_ID, *RFM_COLUMNS, "cluster", LABEL)
    labelled = lookup_join(features, customers, [CUSTOMER_ID], row_count="frequency")
    write_csv(labelled.select(*features.columns, LABEL), f"{folder}/labelled")
    return lookup_join(
        payments.select(*ID_COLUMNS), customers, [CUSTOMER_ID], row_count="frequency"
    )

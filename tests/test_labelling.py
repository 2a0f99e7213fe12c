"""Tests for RFM metrics, k-means clustering and proxy labelling."""

import json
from datetime import datetime

import numpy as np
import pytest

from creditloom.operators import kmeans
from creditloom.operators.features import LABELLED_TABLE_TYPES
from creditloom.operators.labelling import (
    STANDARD_COLUMNS,
    flag_least_engaged,
    label_customers,
)
from creditloom.operators.rfm import RFM_COLUMNS, compute_rfm
from creditloom.plans import features, features_sql, labelling, labelling_sql
from creditloom.sources.csv import load_saved_csv
from creditloom.sources.tables import read_table, to_ddl
from tests.helpers import assert_matches_sql, assert_same_rows, run_sql


def raw_points(data_dir):
    rfm = (
        run_sql(labelling_sql.CUSTOMER_RFM, data_dir)
        .to_pandas()
        .dropna(subset="recency")
    )
    return rfm.set_index("customer_id").sort_index()[list(RFM_COLUMNS)]


def standardise_points(raw, points=None):
    return (
        np.asarray(raw if points is None else points) - raw.mean().to_numpy()
    ) / raw.std(ddof=0).to_numpy()


def distances(points, centres):
    return np.linalg.norm(np.asarray(points)[:, None] - np.asarray(centres), axis=2)


def test_recency_counts_whole_days_from_day_after_last_payment(six_payments):
    rfm = compute_rfm(six_payments).drop("snapshot")
    assert sorted(rfm.collect()) == [
        (101, 2, 2, 250),
        (102, 1, 3, 750),
        (103, 1, 1, 400),
    ]


def test_recency_is_negative_after_snapshot(six_payments):
    rfm = compute_rfm(six_payments, datetime(2025, 12, 3, 10, 40))
    assert dict(rfm.select("customer_id", "recency").collect()) == {
        101: 1,
        102: -1,
        103: 0,
    }


def test_least_engaged_customer_is_high_risk(six_payments):
    labels = label_customers(six_payments)
    assert dict(labels.customers.select("customer_id", "is_high_risk").collect()) == {
        101: 1,
        102: 0,
        103: 0,
    }
    assert sorted(cluster.engagement for cluster in labels.clusters) == [
        126,
        200.5,
        376.5,
    ]
    assert labels.report()["label_counts"] == {
        0: {"customers": 2, "payments": 4},
        1: {"customers": 1, "payments": 2},
    }


def test_engagement_tie_flags_lowest_cluster_id(table):
    rows = [(2, 9, 1, 3), (1, 1, 3, 1), (0, 1, 9, 9)]
    clustered_df = table("cluster int, recency int, frequency int, monetary int", rows)
    assert flag_least_engaged(clustered_df).high_risk_cluster == 1


def test_clustering_converges_and_reports_cluster_sizes(spark, sample_dir, tmp_path):
    actual = (
        labelling.cluster_customers(spark, sample_dir, tmp_path)
        .orderBy("customer_id")
        .toPandas()
    )
    points = actual[list(STANDARD_COLUMNS)]
    np.testing.assert_allclose(points, standardise_points(raw_points(sample_dir)))
    centre_distances = distances(points, points.groupby(actual.cluster).mean())
    assert centre_distances.shape[1] == 3
    assert (
        centre_distances[np.arange(len(actual)), actual.cluster]
        - centre_distances.min(axis=1)
    ).max() <= 0.02
    sizes = json.loads((tmp_path / "cluster_sizes.json").read_text())
    assert sizes == actual.cluster.astype(str).value_counts().to_dict()


def test_labels_do_not_depend_on_partitioning(spark, sample_dir, as_if_large):
    payments_df = read_table(spark, sample_dir, "payments")
    assert_same_rows(
        label_customers(payments_df.repartition(7)).customers,
        label_customers(payments_df).customers,
    )


@pytest.mark.parametrize(
    ("values", "sizes"),
    [([0, 1e-4, 1e-4, 9], [1, 1, 2]), ([0.1] * 7, [0, 0, 7]), ([], [0, 0, 0])],
)
def test_no_empty_clusters_given_enough_distinct_points(table, values, sizes):
    [run] = kmeans.cluster_seeded(
        table("x double", [(value,) for value in values]), ["x"], [3], seed=1
    )
    assert sorted(run.sizes) == sizes


def test_warm_start_matches_lloyds_algorithm_and_saves_centres(
    spark, sample_dir, tmp_path
):
    raw = raw_points(sample_dir)
    points, centres = standardise_points(raw), standardise_points(
        raw, labelling.SEGMENT_CENTRES
    )
    iterations, shift = 0, np.inf
    while shift > 1e-4:
        nearest = distances(points, centres).argmin(axis=1)
        new_centres = np.array(
            [
                points[nearest == k].mean(axis=0) if k in nearest else centres[k]
                for k in range(3)
            ]
        )
        iterations, shift, centres = (
            iterations + 1,
            np.sum((new_centres - centres) ** 2),
            new_centres,
        )
    nearest = distances(points, centres).argmin(axis=1)
    high_risk_cluster = (raw.frequency + raw.monetary).groupby(nearest).mean().idxmin()

    actual = sorted(
        labelling.cluster_from_centres(spark, sample_dir, tmp_path).collect()
    )
    assert actual == [
        (customer, k, int(k == high_risk_cluster), iterations)
        for customer, k in zip(raw.index, nearest)
    ]
    centres_path = tmp_path / "centres.json"
    np.testing.assert_allclose(
        standardise_points(raw, json.loads(centres_path.read_text())), centres
    )
    rerun = sorted(
        labelling.cluster_from_centres(
            spark, sample_dir, tmp_path, centres=str(centres_path)
        ).collect()
    )
    assert rerun == [(*row[:3], 1) for row in actual]


def test_empty_cluster_centre_is_unchanged(table):
    run = kmeans.cluster_from_centres(
        table("x double", [(0.0,), (2.0,)]), ["x"], np.array([[0.0], [50.0]])
    )
    assert (run.centres.tolist(), run.iterations) == ([[1.0], [50.0]], 2)


def test_sweep_accounts_for_all_variance(spark, sample_dir):
    points = standardise_points(raw_points(sample_dir))
    sweep = labelling.cluster_count_sweep(spark, sample_dir).toPandas()
    assert sweep.groupby("k").size().to_dict() == {k: k for k in range(2, 7)}
    for _, clusters in sweep.groupby("k"):
        means = clusters[list(STANDARD_COLUMNS)]
        assert clusters.customers.sum() == len(points)
        assert (
            clusters.within_ss + clusters.customers * (means**2).sum(axis=1)
        ).sum() == pytest.approx(points.size)
        assert clusters.within_ss.sum() - np.sum(
            distances(points, means).min(axis=1) ** 2
        ) <= 0.001 * len(points)


@pytest.mark.parametrize("features_saved_before", [False, True])
def test_proxy_target_labels_every_payment(
    spark, odd_dir, tmp_path, features_saved_before
):
    if features_saved_before:
        features.feature_table(spark, odd_dir, tmp_path / "before")
    features_path = (
        str(tmp_path / "before" / "features") if features_saved_before else None
    )
    result_df = labelling.proxy_target(
        spark, odd_dir, tmp_path, saved_features=features_path
    )

    expected_sql = f"""SELECT transaction_id, customer_id, recency, frequency, monetary
                   FROM payments LEFT JOIN ({labelling_sql.CUSTOMER_RFM}) USING (customer_id)"""
    assert_matches_sql(result_df.drop("cluster", "is_high_risk"), expected_sql, odd_dir)
    customers = result_df.drop("transaction_id").dropna(subset="customer_id").distinct()
    assert_same_rows(labelling.assign_high_risk(spark, odd_dir), customers)
    customers = customers.toPandas()
    assert (
        customers.recency.isna().any()
        and (customers.recency.isna() == customers.is_high_risk.isna()).all()
    )
    high_risk_cluster = (
        (customers.frequency + customers.monetary)
        .groupby(customers.cluster)
        .mean()
        .idxmin()
    )
    assert (
        (customers.cluster == high_risk_cluster) == (customers.is_high_risk == 1)
    ).all()

    assert (
        json.loads((tmp_path / "report.json").read_text())["high_risk_cluster"]
        == high_risk_cluster
    )
    saved_df = load_saved_csv(
        spark, tmp_path / "labelled", to_ddl(LABELLED_TABLE_TYPES)
    )
    assert_matches_sql(
        saved_df.drop("is_high_risk"), features_sql.FEATURE_TABLE, odd_dir
    )
    assert_same_rows(
        *(df.select("transaction_id", "is_high_risk") for df in (saved_df, result_df))
    )


def test_labelling_empty_table_returns_no_rows(spark, empty_dir):
    for job in (
        labelling.proxy_target,
        labelling.cluster_from_centres,
        labelling.cluster_count_sweep,
    ):
        assert job(spark, empty_dir).count() == 0

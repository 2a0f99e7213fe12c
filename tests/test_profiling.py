"""Tests for exact and approximate profiling: summary statistics, outliers, categories, correlations and densities."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from creditloom.operators.categories import category_diversity, commonest_categories
from creditloom.operators.correlation import correlation_matrix
from creditloom.operators.density import histograms, kernel_densities
from creditloom.operators.distribution import Distribution
from creditloom.operators.profiling import overview
from creditloom.operators.sketches import estimate_distinct_counts, estimate_quantiles
from creditloom.plans import exploration, features_sql
from tests.helpers import run_sql


@pytest.fixture
def sample(table):
    rows = [
        (100, 10, "A"),
        (200, 20, "A"),
        (300, 30, "B"),
        (400, 40, "B"),
        (10_000, 500, "B"),
    ]
    return table("Amount bigint, Value bigint, Category string", rows)


def collect_by_column(df):
    return {row.column_name: row for row in df.collect()}


def assert_near_rank(estimate, values, probability):
    values, count = np.sort(values), len(values)
    min_rank = math.floor((probability - 0.001) * count)
    max_rank = math.ceil((probability + 0.001) * count) + 1
    assert (
        values[max(min_rank, 1) - 1] - 1e-6
        <= estimate
        <= values[min(max_rank, count) - 1] + 1e-6
    )


def test_overview_of_table_without_nulls(sample):
    assert overview(sample).collect() == [
        ("Amount", 1, "bigint", 5, 5, 0, 0.0),
        ("Value", 2, "bigint", 5, 5, 0, 0.0),
        ("Category", 3, "string", 5, 5, 0, 0.0),
    ]


def test_summary_uses_bias_corrected_moments(sample, either_size):
    summary = collect_by_column(Distribution.of(sample, ["Amount", "Value"]).summary())
    assert summary["Amount"][1:-2] == pytest.approx(
        (5, 5, 2200, 4361.765698, 100, 200, 300, 400, 10_000)
    )
    assert (summary["Amount"].skew, summary["Amount"].kurtosis) == pytest.approx(
        (2.232396, 4.986866)
    )
    assert (summary["Value"].skew, summary["Value"].kurtosis) == pytest.approx(
        (2.220640, 4.944867)
    )


def test_summary_of_constant_sparse_and_empty_columns(table):
    rows = [(0.1, 1.0, None), (0.1, 2.0, math.nan), *[(0.1, None, None)] * 5]
    df = table("constant double, `two.values` double, empty double", rows)
    summary = collect_by_column(Distribution.of(df, df.columns).summary())
    assert summary["constant"][2:] == (7, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1, 0.0, 0.0)
    assert summary["two.values"][2:] == pytest.approx(
        (2, 1.5, math.sqrt(0.5), 1, 1.25, 1.5, 1.75, 2, None, None)
    )
    assert summary["empty"][1:] == (7, 0, *[None] * 9)


def test_outliers_are_strictly_outside_iqr_bounds(sample, table):
    amount = Distribution.of(sample, ["Amount"]).outliers().first()
    assert (
        amount.lower_bound,
        amount.upper_bound,
        amount.outlier_count,
        amount.outlier_pct,
    ) == (-100, 700, 1, 0.2)
    boundary_stats = (
        Distribution.of(table("x int", [(1,), (2,), (3,), (4,), (7,)]), ["x"])
        .outliers()
        .first()
    )
    assert (boundary_stats.outlier_count, boundary_stats.whisker_high) == (0, 7)


def test_category_diversity_reports_entropy_in_nats(sample):
    assert category_diversity(sample, ["Category"]).first()[1:] == pytest.approx(
        (2, 0.6, 0.673012)
    )


def test_top_categories_break_ties_by_code_point(table):
    df = table(
        "c string",
        [(text,) for text in ("b", "\U0001f4b3", "～", "B", None, None, "z", "z")],
    )
    assert [
        row.category
        for row in commonest_categories(df, ["c"]).orderBy("place").collect()
    ] == ["z", "B", "b", "～"]


@pytest.mark.parametrize(
    ("method", "expected"), [("pearson", 0.999637), ("spearman", 1), ("kendall", 1)]
)
def test_correlation_matrix_matches_known_values(sample, method, expected):
    matrix = {
        row[:2]: row.correlation
        for row in correlation_matrix(sample, ["Amount", "Value"], method).collect()
    }
    assert len(matrix) == 4 and matrix["Amount", "Amount"] == 1
    assert (
        matrix["Amount", "Value"]
        == matrix["Value", "Amount"]
        == pytest.approx(expected)
    )


def brute_force_kendall(x, y):
    dx = np.sign(np.subtract.outer(x, x))
    dy = np.sign(np.subtract.outer(y, y))
    denominator = math.sqrt(np.count_nonzero(dx) * np.count_nonzero(dy))
    return np.sum(dx * dy) / denominator if denominator else math.nan


@pytest.mark.parametrize("method", ["pearson", "spearman", "kendall"])
def test_correlation_drops_missing_values_pairwise(table, either_size, method):
    rng, rows = random.Random(7), []
    for _ in range(600):
        x = rng.choice([0.0, rng.gauss(0, 1)])
        masked = (
            rng.choice([None, math.nan]) if rng.random() < 0.1 else v
            for v in (x, 1e6 - x + rng.randrange(4))
        )
        rows.append((*masked, float(rng.randrange(3)), 0.1, None))
    df = table("x double, y double, few double, constant double, empty double", rows)
    pandas_df = df.toPandas()
    for a, b, pair_count, correlation in correlation_matrix(
        df, df.columns, method
    ).collect():
        x, y = pandas_df[[a, b]].dropna().to_numpy().T
        assert pair_count == len(x)
        if len(set(x)) < 2 or len(set(y)) < 2:
            assert correlation is None
        elif method == "kendall":
            assert correlation == pytest.approx(brute_force_kendall(x, y), abs=1e-12)
        else:
            assert correlation == pytest.approx(
                pd.DataFrame({"x": x, "y": y}).corr(method).iloc[0, 1], abs=1e-8
            )


def test_correlation_rejects_unknown_method(sample):
    with pytest.raises(ValueError, match="pearson, spearman, kendall"):
        correlation_matrix(sample, ["Amount"], "cosine")


def test_histograms_include_last_bin_edge_and_pad_constant_range(table):
    df = table(
        "x double, constant int, empty double",
        [(0.0, 3, None), (1.0, 3, None), (4.0, 3, math.nan)],
    )
    bins = sorted(
        histograms(df, df.columns, bins=2, transforms=["raw"])
        .drop("transform")
        .collect()
    )
    assert bins == [
        ("constant", 0, 2.5, 3, 0),
        ("constant", 1, 3, 3.5, 3),
        ("x", 0, 0, 2, 2),
        ("x", 1, 2, 4, 1),
    ]


def test_kernel_densities_are_exact_in_tails(table):
    values = np.append(np.random.default_rng(1).normal(size=500), 60.0)
    df = table("x double, constant int", [(value, 1) for value in values])
    curve = (
        kernel_densities(df, df.columns, transforms=["raw"])
        .orderBy("point_no")
        .toPandas()
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    offsets = (np.linspace(values.min(), 60, 200)[:, None] - values) / bandwidth
    expected = np.exp(-(offsets**2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    np.testing.assert_allclose(
        curve.density, np.where(expected < 1e-30, 0, expected), rtol=1e-9
    )


def test_approx_density_error_is_within_one_percent_of_peak(spark, sample_dir):
    exact = exploration.amount_density(spark, sample_dir).toPandas()
    merged = exact.merge(
        exploration.approx_amount_density(spark, sample_dir).toPandas()
    )
    assert len(merged) == 800
    for _, curve in merged.groupby(["column_name", "transform"]):
        assert (
            curve.density - curve.density_estimate
        ).abs().max() <= 0.01 * curve.density.max()


def test_approx_quantiles_stay_within_rank_error_on_large_input(spark):
    df = spark.range(300_000, numPartitions=12).selectExpr("exp(randn(1) * 3) AS x")
    probabilities = [0.05, 0.5, 0.95]
    values = df.toPandas().x
    for probability, estimate in zip(
        probabilities, estimate_quantiles(df, ["x"], probabilities).first().estimates
    ):
        assert_near_rank(estimate, values, probability)


def test_approx_feature_quantiles(spark, odd_dir, empty_dir):
    feature_table = run_sql(features_sql.FEATURE_TABLE, odd_dir).to_pandas()
    rows = exploration.approx_feature_quantiles(spark, odd_dir).collect()
    assert len({(row.feature, row.percent) for row in rows}) == len(rows) == 190
    for row in rows:
        assert row.present_count == feature_table[row.feature].count()
        assert_near_rank(
            row.estimate, feature_table[row.feature].dropna(), row.percent / 100
        )
    assert [
        row[2:]
        for row in exploration.approx_feature_quantiles(spark, empty_dir).collect()
    ] == [(0, None)] * 190


def test_outlier_counts_are_exact_for_approx_iqr_bounds(spark, odd_dir, empty_dir):
    payments = pd.read_parquet(f"{odd_dir}/payments.parquet")
    for name, row in collect_by_column(
        exploration.approx_outlier_metrics(spark, odd_dir)
    ).items():
        values = payments[name].dropna()
        assert_near_rank(row.q1, values, 0.25)
        assert_near_rank(row.q3, values, 0.75)
        assert (row.row_count, row.present_count) == (len(payments), len(values))
        assert (
            row.outlier_count
            == (~values.between(row.lower_bound, row.upper_bound)).sum()
            > 0
        )
    assert exploration.approx_outlier_metrics(spark, empty_dir).first()[1:] == (
        0,
        0,
        None,
        None,
        None,
        None,
        0,
        None,
    )


def test_approx_distinct_counts_ignore_duplicates_and_order(spark):
    df = spark.range(200_000).selectExpr(
        "id", "nullif(repeat('a', id % 3), 'aa') AS text", "double('nan') AS gaps"
    )
    baseline, duplicated = (
        collect_by_column(estimate_distinct_counts(input_df))
        for input_df in (df.coalesce(1), df.union(df).repartition(5))
    )
    assert (
        baseline["id"].distinct_estimate
        == duplicated["id"].distinct_estimate
        == pytest.approx(200_000, rel=0.05)
    )
    assert (baseline["text"][1:], baseline["gaps"][1:]) == ((133_334, 2), (0, 0))


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, odd_dir):
    estimates = collect_by_column(exploration.approx_distinct_counts(spark, odd_dir))
    expected = pd.read_parquet(f"{odd_dir}/payments.parquet").nunique().to_dict()
    assert {name: row.distinct_estimate for name, row in estimates.items()} == expected


def test_pearson_is_numerically_stable_with_large_offsets_across_partitions(spark):
    column_exprs = (
        "1e9 + id AS a",
        "IF(id < 2000, NULL, -1e7 + id % 977 + id / 9) AS b",
        "IF(id < 2000, id, 5) AS c",
    )
    df = spark.range(30_000, numPartitions=5).selectExpr(*column_exprs)
    actual = {
        (row.column_a, row.column_b): row.correlation
        for row in correlation_matrix(df, df.columns).collect()
    }
    expected = df.toPandas().corr()
    assert [actual["a", column] for column in "bc"] == pytest.approx(
        list(expected.a[1:]), rel=1e-9
    )
    assert actual["b", "c"] is None

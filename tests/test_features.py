"""Tests for feature engineering, train/test splits and incremental feature stores."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit

from creditloom.columns import AGGREGATE_FEATURES, CALENDAR_FEATURES
from creditloom.operators.features import (
    FEATURE_TABLE_TYPES,
    add_calendar_features,
    aggregate_customers,
    build_feature_table,
    numeric_features,
)
from creditloom.operators.incremental import CustomerAggregateStore, FeatureStore
from creditloom.plans import features, features_sql
from creditloom.sources import files, store
from creditloom.sources.csv import load_saved_csv
from creditloom.sources.store import KeyedStore
from creditloom.sources.tables import read_table, to_ddl
from tests.helpers import assert_matches_sql, assert_same_rows, run_sql


def test_calendar_features(six_payments):
    assert add_calendar_features(six_payments).select(*CALENDAR_FEATURES).first() == (
        10,
        1,
        12,
        2025,
    )


def test_calendar_features_support_a_fallback_format(table):
    df = table("at string", [("12/01/2025 07:00:00",), ("2025-12-02",), ("junk",)])
    calendar_df = add_calendar_features(df, "at", second_format="MM/dd/yyyy HH:mm:ss")
    assert calendar_df.select(*CALENDAR_FEATURES).collect() == [
        (7, 1, 12, 2025),
        (0, 2, 12, 2025),
        (None,) * 4,
    ]


def test_customer_aggregates(six_payments):
    assert sorted(aggregate_customers(six_payments).collect()) == [
        (101, 250, 125, 2, pytest.approx(35.355339)),
        (102, 750, 250, 3, 50),
        (103, 400, 400, 1, 0),
    ]


def test_feature_table_accepts_string_customer_ids(six_payments, either_size):
    string_id_df = six_payments.withColumn(
        "customer_id", concat(lit("customer "), "customer_id")
    )
    assert_same_rows(
        *(
            build_feature_table(payments).drop("customer_id")
            for payments in (string_id_df, six_payments)
        )
    )


def test_numeric_features_exclude_ids_and_label(six_payments):
    labelled = build_feature_table(six_payments).withColumn("is_high_risk", lit(1))
    assert numeric_features(labelled) == [
        "amount",
        *CALENDAR_FEATURES,
        *AGGREGATE_FEATURES,
    ]


def test_feature_table_error_reports_missing_column(six_payments):
    with pytest.raises(ValueError, match="lacks the column.* amount"):
        build_feature_table(six_payments.drop("amount"))


def test_saved_feature_table_loads_with_declared_schema(spark, odd_dir, tmp_path):
    features.feature_table(spark, odd_dir, tmp_path)
    loaded = load_saved_csv(spark, tmp_path / "features", to_ddl(FEATURE_TABLE_TYPES))
    assert_matches_sql(loaded, features_sql.FEATURE_TABLE, odd_dir)


def test_split_is_exact_stratified_and_random(spark, sample_dir, either_size):
    split_pdf = features.stratified_split(spark, sample_dir).toPandas()
    matrix = run_sql(features_sql.TRAINING_MATRIX, sample_dir).to_pandas()
    key_columns = ["transaction_id", "is_high_risk"]
    assert (
        split_pdf.value_counts(key_columns).to_dict()
        == matrix.value_counts(key_columns).to_dict()
    )
    is_test = split_pdf.side == "test"
    assert (
        is_test.sum() == math.ceil(len(split_pdf) / 5)
        and (is_test == split_pdf.fold.isna()).all()
    )
    for _, stratum in split_pdf.groupby("is_high_risk"):
        assert (
            abs((stratum.side == "test").sum() - len(stratum) * is_test.mean()) <= 0.5
        )
        fold_sizes = stratum.fold.value_counts()
        assert len(fold_sizes) == 3 and fold_sizes.max() - fold_sizes.min() <= 1
    low_id_is_test = is_test[
        split_pdf.transaction_id <= split_pdf.transaction_id.median()
    ]
    assert abs(low_id_is_test.mean() - 0.2) < 5 * math.sqrt(0.16 / len(low_id_is_test))


def test_customer_split_assigns_each_customer_to_one_split(spark, odd_dir):
    split_pdf = features.customer_split(spark, odd_dir).toPandas()
    customers = split_pdf.drop(columns="transaction_id").drop_duplicates()
    assert len(split_pdf) == run_sql(features_sql.TRAINING_MATRIX, odd_dir).num_rows
    assert customers.customer_id.is_unique and (
        customers.side == "test"
    ).sum() == math.ceil(len(customers) / 5)


@pytest.mark.parametrize(
    ("limit", "value", "obsolete"),
    [("MIN_COMPACTION_BYTES", 0, [0, 1, 2, 3]), ("MAX_CHANGE_FOLDERS", 3, [1, 2, 3])],
)
def test_store_upserts_across_compactions(
    spark, table, tmp_path, monkeypatch, limit, value, obsolete
):
    monkeypatch.setattr(store, limit, value)
    expected = {}
    with pytest.raises(FileNotFoundError):
        KeyedStore(spark, str(tmp_path), {"rows": "key"}).read("rows")
    for batch, keys in enumerate([(1, 2, None), (2, 3), (3, None), (1,), (), (4, 2)]):
        reopened = KeyedStore(spark, str(tmp_path), {"rows": "key"})
        assert reopened.commit(
            f"day/{batch}: a-b",
            rows=table("key int, value int", [(key, batch) for key in keys]),
        )
        assert not reopened.commit(
            "day/0: a-b", rows=table("key int, value int", [(9, 9)])
        )
        expected |= dict.fromkeys(keys, batch)
        assert Counter(map(tuple, reopened.read("rows").collect())) == Counter(
            expected.items()
        )
    assert reopened.obsolete_folders() == [
        f"{tmp_path}/rows/{version:09d}" for version in obsolete
    ]


def test_store_finds_latest_commit_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "_commits").mkdir()
    monkeypatch.delattr(files, "list_names")
    for version in range(20):
        assert KeyedStore(spark, str(tmp_path), {"rows": "key"}).versions() == version
        (tmp_path / "_commits" / f"{version:09d}").touch()


@pytest.mark.parametrize(
    ("kind", "before", "after"),
    [
        (
            CustomerAggregateStore,
            features_sql.CUSTOMER_AGGREGATES,
            features_sql.AGGREGATES_WITH_FEED,
        ),
        (
            FeatureStore,
            features_sql.FEATURE_TABLE,
            features_sql.CORRECTED_FEATURE_TABLE,
        ),
    ],
    ids=["aggregates", "features"],
)
def test_stores_handle_failed_replayed_and_reordered_batches(
    spark, odd_dir, tmp_path, monkeypatch, kind, before, after
):
    def interrupt_commit(*args):
        raise InterruptedError

    feed = read_table(spark, odd_dir, "payment_feed")
    older_df = feed.where("delivery_id < 930")
    newer_df = feed.where("delivery_id >= 930")
    assert kind(spark, str(tmp_path)).load_history(
        read_table(spark, odd_dir, "payments")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", interrupt_commit)
        kind(spark, str(tmp_path)).merge("older", older_df)

    resumed = kind(spark, str(tmp_path))
    assert_matches_sql(resumed.read(), before, odd_dir)
    assert not resumed.load_history(read_table(spark, odd_dir, "payments"))
    batches = [("newer", newer_df), ("newer", newer_df), ("older", older_df)]
    assert [resumed.merge(*batch) for batch in batches] == [True, False, True]
    assert_matches_sql(resumed.read(), after, odd_dir)

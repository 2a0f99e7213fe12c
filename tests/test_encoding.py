"""Tests for imputation, scaling, one-hot encoding and Weight of Evidence."""

import math

import numpy as np
import pytest

from creditloom.operators.features import build_feature_table
from creditloom.operators.preprocessing import Preprocessor, Vocabulary
from creditloom.operators.scaling import (
    fill_missing,
    compute_medians,
    compute_modes,
    fit_scaling_params,
    standardise,
)
from creditloom.operators.woe import WoeEncoder
from creditloom.plans import encoding
from tests.helpers import assert_same_rows


def test_imputes_missing_values_with_interpolated_median_or_smallest_mode(table):
    rows = [
        (1.0, "b", 10, None),
        (2.0, "b", 9, None),
        (3.0, "a", None, None),
        (10.0, "a", None, None),
    ]
    df = table(
        "x double, text string, code int, empty string",
        [*rows, (math.nan, None, None, None)],
    )
    fill_values = compute_medians(df, ["x"]) | compute_modes(
        df, ["text", "code", "empty"]
    )
    assert fill_missing(df, fill_values).collect()[-1] == (2.5, "a", 9, None)


def test_scaling_uses_population_stddev_and_handles_constant_columns(table):
    df = table(
        "x int, constant double, empty double",
        [(1, 0.1, None), (3, 0.1, None), (None, 0.1, None)],
    )
    assert standardise(df, fit_scaling_params(df, df.columns)).collect() == [
        (-1, 0, None),
        (1, 0, None),
        (None, 0, None),
    ]


def test_one_hot_sorts_numeric_categories_by_value_and_ignores_unseen(
    table, either_size
):
    vocabulary = Vocabulary.learn(
        table("code int, text string", [(10, "b"), (9, ""), (None, None)]),
        ["code", "text"],
    )
    indexed_df = vocabulary.add_slots(
        table(
            "id int, code int, text string",
            [(1, 9, "b"), (2, 10, "z"), (3, None, None)],
        )
    )
    assert dict(indexed_df.select("id", vocabulary.hot_positions()).collect()) == {
        1: [0, 3],
        2: [1],
        3: [],
    }


def test_matrix_matches_wide_table(six_payments, tmp_path):
    features = build_feature_table(six_payments)
    preprocessor = Preprocessor.fit(features)
    wide_pdf = (
        preprocessor.to_frame(features, ["transaction_id"])
        .orderBy("transaction_id")
        .toPandas()
    )
    matrix = preprocessor.write_matrix(
        preprocessor.transform(features), ["transaction_id"], str(tmp_path)
    )
    assert preprocessor.width == 21 and wide_pdf.shape == (6, 22)
    assert list(wide_pdf.columns[1:]) == [
        row.feature_name for row in preprocessor.state().orderBy("position").collect()
    ]
    assert (
        list(wide_pdf.currency_code_EUR) == [0, 0, 1, 1, 1, 0]
        and not wide_pdf.transaction_year.any()
    )
    vectors = [
        row.features.toArray() for row in matrix.orderBy("transaction_id").collect()
    ]
    np.testing.assert_array_equal(vectors, wide_pdf.iloc[:, 1:])


@pytest.mark.parametrize(
    ("numeric", "categorical"),
    [(["x", "no_x"], ["text", "no_text"]), (["x"], []), ([], ["text"])],
)
def test_preprocessor_save_load_round_trip(
    spark, table, tmp_path, numeric, categorical
):
    df = table(
        "x int, no_x int, text string, no_text string",
        [(1, None, "a", None), (None, None, None, None)],
    )
    fitted = Preprocessor.fit(df, numeric, categorical)
    fitted.save(str(tmp_path))
    loaded = Preprocessor.load(spark, str(tmp_path))
    assert_same_rows(loaded.transform(df), fitted.transform(df))
    assert_same_rows(loaded.state(), fitted.state())


def test_wide_table_has_safe_names_and_one_indicator_per_column(spark, odd_dir):
    wide_pdf = encoding.encoded_feature_frame(spark, odd_dir).toPandas()
    matrix = encoding.encoded_feature_matrix(spark, odd_dir).toPandas()
    assert wide_pdf.shape == (len(matrix), matrix.width[0] + 1)
    assert wide_pdf.columns.str.lower().is_unique and all(
        name.isidentifier() for name in wide_pdf.columns
    )
    active_indices = (
        np.nonzero(wide_pdf.sort_values("transaction_id").iloc[:, 9:].to_numpy())[
            1
        ].reshape(-1, 5)
        + 8
    )
    np.testing.assert_array_equal(
        active_indices, matrix.sort_values("transaction_id").filter(like="_slot")
    )


def test_to_frame_raises_when_max_columns_is_exceeded(table):
    df = table("text string", [("a",), ("b",)])
    with pytest.raises(ValueError, match="write_matrix"):
        Preprocessor.fit(df, [], ["text"]).to_frame(df, [], max_columns=1)


@pytest.mark.parametrize(
    ("label_type", "good", "bad"), [("int", 0, 1), ("string", "no", "yes")]
)
def test_woe_encodes_categorical_features(table, label_type, good, bad):
    rows = (
        [("A", bad)] * 3
        + [("A", good), ("B", bad)]
        + [("B", good)] * 3
        + [(None, bad), (None, good), ("C", None)]
    )
    encoder = WoeEncoder("label", ["text"]).fit(
        table(f"text string, label {label_type}", rows)
    )
    encoded = encoder.transform(
        table("id int, text string", [(1, "A"), (2, "B"), (3, None), (4, "C")])
    )
    assert dict(encoded.collect()) == pytest.approx(
        {1: math.log(3), 2: -math.log(3), 3: 0, 4: 0}
    )
    assert encoder.strengths() == [("text", "category", 3, pytest.approx(0.878890))]


def test_woe_defaults_to_numeric_columns_and_preserves_all_rows(table):
    rows = [(10, 5, "a", 0), (20, 3, "a", 1), (30, 2, "a", 0), (40, 7, "a", 1)]
    encoder = WoeEncoder()
    encoded = encoder.fit_transform(
        table(
            "feature1 bigint, feature2 bigint, text string, is_high_risk bigint", rows
        )
    )
    assert encoder.features == ["feature1", "feature2"]
    assert encoded.collect() == [(0, 0, "a", label) for *_, label in rows]


def test_monotonic_feature_gets_twenty_bins_with_unbounded_outer_edges(
    spark, table, either_size
):
    df = spark.range(2_000).selectExpr(
        "id AS x", "int(id % 100 <= id DIV 100) AS is_high_risk"
    )
    encoder = WoeEncoder().fit(df)
    bins = encoder.bin_table().orderBy("bin_no").collect()
    assert [(row.bin_no, row.events, row.non_events) for row in bins] == [
        (i, i, 100 - i) for i in range(1, 21)
    ]
    assert [row.upper_edge for row in bins] == pytest.approx(
        [*(1_999 * i / 20 for i in range(1, 20)), None]
    )
    encoded = encoder.transform(
        table("x double", [(-1e9,), (bins[0].upper_edge,), (1e9,), (None,)])
    ).collect()
    assert [row.x for row in encoded] == [bins[0].woe, bins[0].woe, bins[-1].woe, 0]


def test_non_monotonic_feature_splits_at_median_even_if_one_bin_is_empty(spark):
    df = spark.range(100).selectExpr("least(id, 9) AS x", "int(id % 2) AS is_high_risk")
    assert WoeEncoder().fit(df).bin_table().collect() == [("x", 1, 9.0, 50, 50, 0.0)]


@pytest.mark.parametrize("features", [["x", "few", "text"], ["x"]])
def test_woe_encoder_save_load_round_trip(spark, tmp_path, features):
    df = spark.range(300).selectExpr(
        "nullif(id, 7) AS x",
        "id % 3 AS few",
        "string(id % 5) AS text",
        "int(id % 7 < id / 90) AS is_high_risk",
    )
    encoder = WoeEncoder(features=features).fit(df)
    encoder.save(str(tmp_path))
    loaded = WoeEncoder.load(spark, str(tmp_path))
    assert_same_rows(loaded.transform(df), encoder.transform(df))
    assert loaded.strengths() == encoder.strengths()


@pytest.mark.parametrize("labels", [[1, 2, 3], [1, 1, None], []])
def test_woe_requires_a_binary_target(table, labels):
    with pytest.raises(ValueError, match="must be binary"):
        WoeEncoder("x", ["x"]).fit(table("x int", [(label,) for label in labels]))


def test_woe_transform_raises_before_fit(six_payments):
    with pytest.raises(RuntimeError, match="Call fit"):
        WoeEncoder().transform(six_payments)

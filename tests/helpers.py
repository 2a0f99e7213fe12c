"""Table comparison assertions and naive reference implementations for verifying results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual, expected):
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual, expected):
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance for summation order."""
    actual, expected = _drop_timezones(actual), _drop_timezones(expected)
    assert actual.column_names == expected.column_names
    assert [_normalise_type(t) for t in actual.schema.types] == [
        _normalise_type(t) for t in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_same_value, found, wanted)), f"{found} != {wanted}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(scores, labels):
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    return float(
        np.mean((np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2)
    )


def impute_and_standardise(train_pdf, pdf=None):
    """Impute missing values in a pandas DataFrame with training medians, then standardise with training statistics."""
    imputed_pdf = train_pdf.fillna(train_pdf.median())
    pdf = train_pdf if pdf is None else pdf
    return (
        (pdf.fillna(train_pdf.median()) - imputed_pdf.mean())
        / imputed_pdf.std(ddof=0).replace(0, 1)
    ).to_numpy()


def logistic_objective(x, y, weights, intercept, c=1.0):
    margin = x @ weights + intercept
    return (
        c * np.sum(np.logaddexp(0, margin) - y * margin) + np.dot(weights, weights) / 2
    )


def newton_logistic(x, y, c=1.0):
    """Return the weights and intercept that minimise :func:`logistic_objective`, using Newton's method."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    solution = np.zeros(design.shape[1])
    for _ in range(60):
        p = np.exp(-np.logaddexp(0, -design @ solution))
        hessian = c * (design.T * (p * (1 - p))) @ design + penalty
        solution -= np.linalg.solve(
            hessian, c * design.T @ (p - y) + penalty @ solution
        )
    return solution[:-1], solution[-1]


def _drop_timezones(table):
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _normalise_type(data_type):
    return [data_type.value_type] if pa.types.is_list(data_type) else data_type


def _sorted_rows(table):
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )

    def sort_key(row):
        values = (
            float(f"{row[i]:.6f}") if isinstance(row[i], float) else row[i]
            for i in column_order
        )
        return [(value is not None, value) for value in values]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _same_value(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return found == wanted

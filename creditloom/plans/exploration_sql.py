"""DuckDB reference queries that define the expected output of the exact exploration jobs."""

from collections.abc import Sequence

from creditloom.columns import (
    AMOUNT_COLUMNS,
    CATEGORY_COLUMNS,
    EXPLORED_CATEGORIES,
    LABEL,
)
from creditloom.plans.features_sql import (
    FEATURE_TABLE,
    TRAINING_FEATURES,
    TRAINING_MATRIX,
    parsed_payments_sql,
)
from creditloom.plans.ingestion_sql import PRESENT_AMOUNT
from creditloom.sources.tables import TABLE_TYPES

_PAYMENTS = f"(SELECT * REPLACE ({PRESENT_AMOUNT} AS amount) FROM payments)"

SUMMARY_STATS = """
count(x) AS present_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value"""

_SHAPE_STATS = """
CASE WHEN count(x) >= 3 THEN CASE WHEN min(x) = max(x) THEN 0 ELSE skewness(x - centre) END END AS skew,
CASE WHEN count(x) >= 4 THEN CASE WHEN min(x) = max(x) THEN 0 ELSE kurtosis(x - centre) END END AS kurtosis"""


def unpivot_sql(table: str, columns: Sequence[str], data_type: str = "DOUBLE") -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and value ``x``, keeping the input columns."""
    values = ", ".join(f"{name}::{data_type}" for name in columns)
    return f"(SELECT *, unnest({list(columns)}) AS column_name, unnest([{values}]) AS x FROM {table})"


def pad_if_empty_sql(table: str) -> str:
    """Build a subquery that adds one all-null row if ``table`` is empty, so reports on it still return rows."""
    return f"(WITH t AS (FROM {table}) FROM t UNION ALL BY NAME SELECT NULL AS filler WHERE NOT EXISTS (FROM t))"


def _summary_sql(table: str, columns: Sequence[str]) -> str:
    return f"""
SELECT column_name, {SUMMARY_STATS}, {_SHAPE_STATS}
FROM (SELECT *, avg(x) OVER (PARTITION BY column_name) AS centre FROM {unpivot_sql(pad_if_empty_sql(table), columns)})
GROUP BY column_name"""


def _amounts_with_bounds_sql(partition_by: str) -> str:
    return f"""(
SELECT *, quantile_cont(x, 0.25) OVER w AS q1, quantile_cont(x, 0.5) OVER w AS median,
       quantile_cont(x, 0.75) OVER w AS q3, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM {unpivot_sql(pad_if_empty_sql(_PAYMENTS), AMOUNT_COLUMNS)} WINDOW w AS (PARTITION BY {partition_by}))"""


def _outliers_sql(group_by: str) -> str:
    return f"""
SELECT {group_by}, count(transaction_id) AS row_count, lower_bound, upper_bound,
       count(*) FILTER (x < lower_bound OR x > upper_bound) AS outlier_count,
       outlier_count / nullif(row_count, 0) AS outlier_pct
FROM {_amounts_with_bounds_sql(group_by)} GROUP BY {group_by}, lower_bound, upper_bound"""


def _diversity_sql(table: str, group_by: str) -> str:
    return f"""
WITH counts AS (SELECT {group_by}, nullif(count(x), 0) AS n
                FROM {unpivot_sql(table, EXPLORED_CATEGORIES, "VARCHAR")} GROUP BY {group_by}, x)
SELECT {group_by}, count(p) AS num_categories, max(p) AS top_category_pct, abs(sum(p * ln(p))) AS entropy
FROM (SELECT *, n / sum(n) OVER (PARTITION BY {group_by}) AS p FROM counts) GROUP BY {group_by}"""


def _overview_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
                   count(*) AS row_count, count({PRESENT_AMOUNT if name == "amount" else name}) AS present_count,
                   row_count - present_count AS missing_count, missing_count / nullif(row_count, 0) AS missing_pct
            FROM {table}"""
        for position, (name, data_type) in enumerate(
            TABLE_TYPES[table].items(), start=1
        )
    )


def _correlations_sql(
    table: str, columns: Sequence[str], coefficient_query: str
) -> str:
    """Build a pairwise correlation query.

    ``coefficient_query`` aggregates the non-null pairs in ``paired`` (column_a, column_b, a, b) into a count ``n``
    and a coefficient ``r`` for each pair of columns.
    """
    structs = ", ".join(
        f"{{column_a: '{a}', column_b: '{b}', a: {a}::DOUBLE, b: {b}::DOUBLE}}"
        for a in columns
        for b in columns
    )
    return f"""
WITH paired AS (FROM (SELECT unnest([{structs}], recursive := true) FROM {table})
                WHERE a IS NOT NULL AND b IS NOT NULL),
names AS (SELECT column_a, unnest({list(columns)}) AS column_b FROM (SELECT unnest({list(columns)}) AS column_a))
SELECT column_a, column_b, coalesce(n, 0)::BIGINT AS pair_count, CASE WHEN isfinite(r) THEN r END AS correlation
FROM names LEFT JOIN ({coefficient_query}) USING (column_a, column_b)"""


COLUMN_OVERVIEW = (
    f"{_overview_sql('payments')} UNION ALL {_overview_sql('payment_feed')}"
)

FIRST_PAYMENTS = f"SELECT * FROM {_PAYMENTS} ORDER BY transaction_id LIMIT 5"

FEATURE_SUMMARY = f"SELECT * RENAME (column_name AS feature) FROM ({_summary_sql(f'({FEATURE_TABLE})', TRAINING_FEATURES)})"

AMOUNT_OUTLIERS = _outliers_sql("column_name")

OUTLIERS_BY_CATEGORY = f"FROM ({_outliers_sql('product_category, column_name')}) WHERE product_category IS NOT NULL"

BOX_PLOTS = f"""
SELECT column_name, least(q1, min(x) FILTER (x >= lower_bound)) AS whisker_low, q1, median, q3,
       greatest(q3, max(x) FILTER (x <= upper_bound)) AS whisker_high,
       count(*) FILTER (x < lower_bound) AS fliers_low, count(*) FILTER (x > upper_bound) AS fliers_high
FROM {_amounts_with_bounds_sql("column_name")} GROUP BY column_name, q1, median, q3"""

CATEGORY_DIVERSITY = _diversity_sql(pad_if_empty_sql("payments"), "column_name")

MONTHLY_CATEGORY_DIVERSITY = _diversity_sql(
    f"""(SELECT *, date_trunc('month', transaction_start_time)::DATE AS month_start FROM {parsed_payments_sql("payments")}
         WHERE transaction_start_time IS NOT NULL)""",
    "month_start, column_name",
)

CATEGORY_COUNTS = f"""
SELECT column_name, x AS category, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM {unpivot_sql("payments", CATEGORY_COLUMNS, "VARCHAR")} WHERE x IS NOT NULL GROUP BY column_name, x"""

TOP_CATEGORIES = f"""
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category))::INT AS place,
       category, row_count
FROM ({CATEGORY_COUNTS}) WHERE column_name IN {EXPLORED_CATEGORIES} QUALIFY place <= 4"""

SIGNED_LOG_AMOUNTS = f"""
SELECT transaction_id, {", ".join(f"sign({c}) * ln(1 + abs({c}::DOUBLE)) AS {c}_log" for c in AMOUNT_COLUMNS)}
FROM {_PAYMENTS}"""

_SERIES = f"""
SELECT column_name, unnest(['raw', 'signed_log']) AS transform, unnest([x, sign(x) * ln(1 + abs(x))]) AS v
FROM {unpivot_sql(_PAYMENTS, AMOUNT_COLUMNS)} WHERE x IS NOT NULL"""

AMOUNT_HISTOGRAMS = f"""
WITH series AS ({_SERIES}),
ranges AS (SELECT column_name, transform, CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS margin,
                  min(v) - margin AS lo, max(v) + margin AS hi
           FROM series GROUP BY column_name, transform),
binned AS (SELECT column_name, transform, least(floor(50 * (v - lo) / (hi - lo)), 49)::INT AS bin_no, count(*) AS n
           FROM series JOIN ranges USING (column_name, transform) GROUP BY ALL)
SELECT column_name, transform, bin_no, lo + bin_no * (hi - lo) / 50 AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / 50 AS upper_edge, coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges) LEFT JOIN binned USING (column_name, transform, bin_no)"""

AMOUNT_DENSITIES = f"""
WITH series AS ({_SERIES}),
ranges AS (SELECT column_name, transform, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
           FROM series GROUP BY column_name, transform HAVING lo < hi),
grid AS (SELECT *, lo + point_no * (hi - lo) / 199 AS x
         FROM (SELECT *, unnest(range(200))::INT AS point_no FROM ranges)),
curves AS (SELECT column_name, transform, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS d
           FROM grid JOIN series USING (column_name, transform) GROUP BY ALL)
SELECT * EXCLUDE (d), CASE WHEN d < 1e-30 THEN 0 ELSE d END AS density FROM curves"""

_PEARSON = """
SELECT column_a, column_b, count(*) AS n, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r
FROM {} GROUP BY column_a, column_b"""

FEATURE_PEARSON = _correlations_sql(
    f"({TRAINING_MATRIX})", (*TRAINING_FEATURES, LABEL), _PEARSON.format("paired")
)

_AVERAGE_RANKS = ", ".join(
    f"""rank() OVER (PARTITION BY column_a, column_b ORDER BY paired.{column})
        + (count(*) OVER (PARTITION BY column_a, column_b, paired.{column}) - 1) / 2 AS {column}"""
    for column in "ab"
)

AMOUNT_SPEARMAN = _correlations_sql(
    parsed_payments_sql("payments"),
    (*AMOUNT_COLUMNS, "transaction_hour"),
    _PEARSON.format(f"(SELECT column_a, column_b, {_AVERAGE_RANKS} FROM paired)"),
)

# Brute-force tau-b compares all distinct (a, b) pairs with each other, so it is only suitable for small tables.
AMOUNT_KENDALL = _correlations_sql(
    _PAYMENTS,
    AMOUNT_COLUMNS,
    """
WITH cells AS (SELECT *, count(*) AS w FROM paired GROUP BY ALL)
SELECT column_a, column_b, sum(s.w) FILTER (s.a = t.a AND s.b = t.b) AS n,
       sum(s.w * t.w * sign(s.a - t.a) * sign(s.b - t.b))
           / sqrt(sum(s.w * t.w) FILTER (s.a != t.a) * sum(s.w * t.w) FILTER (s.b != t.b)) AS r
FROM cells s JOIN cells t USING (column_a, column_b) GROUP BY column_a, column_b""",
)


def _unpivot_metrics_sql(report_query: str, metrics: str) -> str:
    subquery = f"(SELECT * RENAME (column_name AS name) FROM ({report_query}))"
    return f"SELECT name, column_name, x FROM {unpivot_sql(subquery, metrics.split())}"


_AMOUNT_SUMMARY = f"SELECT *, min_value AS min, max_value AS max FROM ({_summary_sql(_PAYMENTS, AMOUNT_COLUMNS)})"
_AMOUNT_PEARSON = f"""
SELECT column_a AS column_name, correlation AS pearson
FROM ({_correlations_sql(_PAYMENTS, AMOUNT_COLUMNS, _PEARSON.format("paired"))}) WHERE column_a != column_b"""

PAYMENT_PROFILE = f"""
SELECT name AS column_name, column_name AS metric, x AS metric_value FROM (
    {_unpivot_metrics_sql(_overview_sql("payments"), "row_count missing_count missing_pct")}
    UNION ALL {_unpivot_metrics_sql(_AMOUNT_SUMMARY, "mean std min q1 median q3 max skew kurtosis")}
    UNION ALL {_unpivot_metrics_sql(AMOUNT_OUTLIERS, "lower_bound upper_bound outlier_count outlier_pct")}
    UNION ALL {_unpivot_metrics_sql(_AMOUNT_PEARSON, "pearson")}
    UNION ALL {_unpivot_metrics_sql(CATEGORY_DIVERSITY, "num_categories top_category_pct entropy")})"""

_NUMERIC_DRIFT_FEATURES = (*AMOUNT_COLUMNS, "transaction_hour")

FEED_STABILITY = f"""
WITH sides AS (
    SELECT *, false AS is_feed FROM {parsed_payments_sql("payments")}
    UNION ALL BY NAME SELECT *, true AS is_feed FROM {parsed_payments_sql("payment_feed")}),
numbers AS (
    SELECT is_feed, unnest({list(_NUMERIC_DRIFT_FEATURES)}) AS feature, unnest([{", ".join(_NUMERIC_DRIFT_FEATURES)}]) AS x
    FROM sides),
edges AS (
    SELECT feature, [xs[(len(xs) - 1) * i // 10 + 1] FOR i IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(x ORDER BY x) AS xs FROM numbers WHERE x IS NOT NULL AND NOT is_feed GROUP BY feature)),
cells AS (
    SELECT is_feed, feature,
           CASE WHEN x IS NOT NULL THEN len([cut FOR cut IN coalesce(cuts, []) IF x > cut]) END::VARCHAR
    FROM numbers LEFT JOIN edges USING (feature)
    UNION ALL SELECT is_feed, unnest({list(CATEGORY_COLUMNS)}), unnest([{", ".join(CATEGORY_COLUMNS)}]) FROM sides),
shares AS (
    SELECT feature, count_if(NOT is_feed) AS old, count_if(is_feed) AS new,
           greatest(old / greatest(sum(old) OVER (PARTITION BY feature), 1), 0.0001) AS h,
           greatest(new / greatest(sum(new) OVER (PARTITION BY feature), 1), 0.0001) AS f
    FROM cells AS cell(is_feed, feature, bin) GROUP BY feature, bin)
SELECT feature, count(h) AS bins, coalesce(sum((f - h) * ln(f / h)), 0) AS psi,
       coalesce(sum(new) FILTER (old = 0), 0)::BIGINT AS unseen_rows
FROM (SELECT unnest({[*_NUMERIC_DRIFT_FEATURES, *CATEGORY_COLUMNS]}) AS feature) LEFT JOIN shares USING (feature)
GROUP BY feature"""

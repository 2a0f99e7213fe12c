"""DuckDB reference queries for the encoding jobs."""

from creditloom.columns import AMOUNT_COLUMNS, ENCODED_CATEGORIES, ENGINEERED_FEATURES
from creditloom.plans.exploration_sql import (
    CATEGORY_COUNTS,
    pad_if_empty_sql,
    unpivot_sql,
)
from creditloom.plans.features_sql import (
    CUSTOMER_AGGREGATES,
    FEATURE_TABLE,
    parsed_payments_sql,
)

_TABLES = f"WITH history AS {parsed_payments_sql('payments')}, feed AS {parsed_payments_sql('payment_feed')}"

_VOCABULARY = f"""
SELECT (row_number() OVER (ORDER BY list_position({list(ENCODED_CATEGORIES)}, column_name), category) - 1)::INT
           AS position,
       column_name AS source_column, category,
       row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category) = 1 AS is_mode
FROM ({CATEGORY_COUNTS}) WHERE column_name IN {ENCODED_CATEGORIES}"""


def _format_columns(template: str, columns: tuple[str, ...]) -> str:
    return ", ".join(template.format(c=name) for name in columns)


MEDIAN_FILLED_FEED = f"""{_TABLES}
SELECT delivery_id, {_format_columns("coalesce({c}::DOUBLE, (SELECT median({c}::DOUBLE) FROM history)) AS {c}", AMOUNT_COLUMNS)},
       {_format_columns("feed.{c} IS NULL AS {c}_filled", AMOUNT_COLUMNS)}
FROM feed"""

_MODE = "(SELECT category FROM vocabulary WHERE source_column = '{c}' AND is_mode)"

MODE_FILLED_FEED = f"""
WITH vocabulary AS ({_VOCABULARY})
SELECT delivery_id, {_format_columns("coalesce({c}, " + _MODE + ") AS {c}", ENCODED_CATEGORIES)} FROM payment_feed"""

_DEVIATION = "(SELECT coalesce(nullif(stddev_pop({c}), 0), 1) FROM history)"
_Z_SCORE = "({c} - (SELECT avg({c}) FROM history)) / " + _DEVIATION + " AS z_{c}"

STANDARDISED_FEED = f"{_TABLES} SELECT delivery_id, {_format_columns(_Z_SCORE, AMOUNT_COLUMNS)} FROM feed"

_POSITION = (
    "(SELECT position FROM vocabulary WHERE source_column = '{c}' AND category = {c})"
)

ONE_HOT_FEED = f"""
WITH vocabulary AS ({_VOCABULARY})
SELECT delivery_id, [p FOR p IN slots IF p IS NOT NULL] AS hot_positions,
       (SELECT count(*) FROM vocabulary)::INT AS width
FROM (SELECT delivery_id, [{_format_columns(_POSITION, ENCODED_CATEGORIES)}] AS slots FROM payment_feed)"""

PREPROCESSOR_STATE = f"""
WITH filled AS (SELECT column_name, median(x) OVER (PARTITION BY column_name) AS fill_value,
                       coalesce(x, fill_value) AS y
                FROM {unpivot_sql(pad_if_empty_sql(f"({FEATURE_TABLE})"), ENGINEERED_FEATURES)})
SELECT (list_position({list(ENGINEERED_FEATURES)}, column_name) - 1)::INT AS position, column_name AS feature_name,
       column_name AS source_column, NULL::VARCHAR AS category, NULL::BOOLEAN AS is_mode, fill_value, avg(y) AS mean,
       CASE WHEN min(y) = max(y) THEN 1 ELSE stddev_pop(y) END AS scale
FROM filled GROUP BY column_name, fill_value
UNION ALL
SELECT position + 8, source_column || '_' || category, source_column, category, is_mode, NULL, NULL, NULL
FROM ({_VOCABULARY})"""

_SCALED = "(SELECT (coalesce(r.{c}, fill_value) - mean) / scale FROM state WHERE source_column = '{c}') AS {c}"
_ONE_HOT_INDEX = "(SELECT position FROM state WHERE source_column = '{c}' AND coalesce(category = r.{c}, is_mode)) AS {c}_slot"
_ENCODED = f"{_format_columns(_SCALED, ENGINEERED_FEATURES)}, {_format_columns(_ONE_HOT_INDEX, ENCODED_CATEGORIES)}"

PREPROCESSED_FEED = f"""
WITH state AS MATERIALIZED ({PREPROCESSOR_STATE})
SELECT delivery_id, {_ENCODED}
FROM (FROM {parsed_payments_sql("payment_feed")} LEFT JOIN ({CUSTOMER_AGGREGATES}) USING (customer_id)) r"""

ENCODED_FEATURE_MATRIX = f"""
WITH state AS MATERIALIZED ({PREPROCESSOR_STATE})
SELECT transaction_id, {_ENCODED}, (SELECT count(*) FROM state)::INT AS width FROM ({FEATURE_TABLE}) r"""

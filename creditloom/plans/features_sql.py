"""DuckDB reference queries that define the expected output of the feature jobs."""

from creditloom.columns import AGGREGATE_FEATURES, AMOUNT_COLUMNS, CALENDAR_FEATURES
from creditloom.plans.ingestion_sql import PRESENT_AMOUNT, START_TIMESTAMP

TRAINING_FEATURES = AMOUNT_COLUMNS + CALENDAR_FEATURES + AGGREGATE_FEATURES

HISTORY_AND_FEED = "(FROM payments UNION ALL SELECT * EXCLUDE (delivery_id, received_at) FROM payment_feed)"


def calendar_features_sql(timestamp: str) -> str:
    """Build the SELECT expressions that extract the four calendar features from a timestamp."""
    return ", ".join(
        f"{name.removeprefix('transaction_')}({timestamp})::INT AS {name}"
        for name in CALENDAR_FEATURES
    )


def parsed_payments_sql(table: str) -> str:
    """Build a payments subquery that parses start times, adds calendar features and converts NaN amounts to null."""
    return f"""(
SELECT *, {calendar_features_sql("transaction_start_time")}
FROM (SELECT * REPLACE ({PRESENT_AMOUNT} AS amount, {START_TIMESTAMP} AS transaction_start_time) FROM {table}))"""


def customer_aggregates_sql(table: str) -> str:
    """Build a query that computes the four customer aggregate features from a payments table."""
    return f"""
SELECT customer_id, coalesce(sum(x), 0) AS total_transaction_amount, avg(x) AS avg_transaction_amount,
       count(transaction_id) AS transaction_count,
       CASE WHEN count(DISTINCT x) > 1 THEN stddev_samp(x) ELSE 0 END AS std_transaction_amount
FROM (SELECT *, {PRESENT_AMOUNT} AS x FROM {table}) WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def _feature_table_sql(table: str) -> str:
    return f"SELECT * FROM {parsed_payments_sql(table)} LEFT JOIN ({customer_aggregates_sql(table)}) USING (customer_id)"


CALENDAR_PARTS = f"""
SELECT transaction_id, transaction_start_time, {", ".join(CALENDAR_FEATURES)} FROM {parsed_payments_sql("payments")}"""

CUSTOMER_AGGREGATES = customer_aggregates_sql("payments")

FEATURE_TABLE = _feature_table_sql("payments")

LABELLED_FEATURE_TABLE = (
    f"SELECT * FROM ({FEATURE_TABLE}) LEFT JOIN risk_labels USING (customer_id)"
)

TRAINING_MATRIX = f"""
SELECT transaction_id, {", ".join(f"{name}::DOUBLE AS {name}" for name in TRAINING_FEATURES)}, is_high_risk
FROM ({LABELLED_FEATURE_TABLE}) WHERE is_high_risk IN (0, 1)"""

CLASS_BALANCE = """
WITH labels AS (SELECT 'customer' AS grain, is_high_risk FROM risk_labels
                UNION ALL SELECT 'payment', is_high_risk FROM payments JOIN risk_labels USING (customer_id))
SELECT grain, is_high_risk, count(*) AS row_count, count(*) / sum(count(*)) OVER per_grain AS share,
       (count(*) OVER per_grain)::INT AS distinct_labels, count(*) OVER per_grain = 2 AS is_binary
FROM labels WHERE is_high_risk IS NOT NULL GROUP BY grain, is_high_risk WINDOW per_grain AS (PARTITION BY grain)"""

AGGREGATES_WITH_FEED = customer_aggregates_sql(HISTORY_AND_FEED)

CORRECTED_FEATURE_TABLE = _feature_table_sql("""(
FROM payments ANTI JOIN payment_feed USING (transaction_id)
UNION ALL
SELECT * EXCLUDE (delivery_id, received_at) FROM payment_feed
QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY transaction_id))""")

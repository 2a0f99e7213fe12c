"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed."""

from creditloom.plans.exploration_sql import AMOUNT_OUTLIERS
from creditloom.plans.features_sql import (
    CUSTOMER_AGGREGATES,
    HISTORY_AND_FEED,
    customer_aggregates_sql,
    parsed_payments_sql,
)
from creditloom.plans.ingestion_sql import TYPED_EXPORT_LINES
from creditloom.plans.labelling_sql import rfm_sql
from creditloom.plans.scoring_sql import REQUEST_SCORES, latest_model_sql, scores_sql

EXPORT_RECONCILIATION = f"""
SELECT file_name, count(*) FILTER (accepted) AS accepted_rows, count(*) FILTER (NOT accepted) AS rejected_rows,
       coalesce(sum(amount) FILTER (accepted), 0) AS total_amount
FROM ({TYPED_EXPORT_LINES}) GROUP BY file_name"""

FEED_AGGREGATES = customer_aggregates_sql("payment_feed")

RFM_WITH_FEED = f"SELECT * EXCLUDE (snapshot) FROM ({rfm_sql(HISTORY_AND_FEED)})"

DAILY_FEED_PROFILE = f"""
WITH fences AS MATERIALIZED (FROM ({AMOUNT_OUTLIERS}) WHERE column_name = 'amount'),
deliveries AS (
    SELECT transaction_start_time::DATE AS paid_on, make_timestamp(epoch_us(received_at))::DATE AS received_on, amount,
           amount NOT BETWEEN (SELECT lower_bound FROM fences) AND (SELECT upper_bound FROM fences) AS outlier
    FROM {parsed_payments_sql("payment_feed")})
SELECT coalesce(paid_on, received_on) AS payment_date, count(*) AS row_count,
       count(*) FILTER (paid_on IS NULL) AS unreadable_times, count(*) FILTER (received_on > paid_on) AS late_rows,
       count(*) FILTER (amount IS NULL) AS missing_amounts, avg(amount) AS mean_amount,
       stddev_samp(amount) AS std_amount, count(*) FILTER (outlier) AS outlier_count
FROM deliveries GROUP BY payment_date"""

DELIVERY_SCORES = f"""
WITH deliveries AS MATERIALIZED (FROM {parsed_payments_sql("payment_feed")} LEFT JOIN ({CUSTOMER_AGGREGATES}) USING (customer_id))
SELECT delivery_id, customer_id, transaction_count IS NOT NULL AS is_known, risk_probability, risk_label
FROM deliveries JOIN ({scores_sql("FROM deliveries", "delivery_id", latest_model_sql())}) USING (delivery_id)"""

HOURLY_SCORING_REPORT = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start, count(*) AS requests,
       count(*) FILTER (risk_label IS NULL) AS rejected, count(*) FILTER (risk_label = 1) AS high_risk,
       avg(risk_probability) AS mean_probability
FROM score_requests LEFT JOIN ({REQUEST_SCORES}) USING (request_id) GROUP BY hour_start"""

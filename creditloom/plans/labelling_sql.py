"""DuckDB reference queries for the labelling jobs that have a fixed expected result."""

from creditloom.operators.rfm import RFM_COLUMNS
from creditloom.plans.exploration_sql import (
    SUMMARY_STATS,
    pad_if_empty_sql,
    unpivot_sql,
)
from creditloom.plans.features_sql import parsed_payments_sql


def rfm_sql(
    payments: str,
    snapshot: str = "max(max(transaction_start_time)) OVER () + INTERVAL 24 HOURS",
) -> str:
    """Build a query for the latest payment time, RFM and snapshot of each non-null customer ID in ``payments``."""
    return f"""
SELECT customer_id, last_time, floor((epoch_us(snapshot) - epoch_us(last_time)) / 86400000000)::BIGINT AS recency,
       frequency, monetary, snapshot
FROM (SELECT customer_id, max(transaction_start_time) AS last_time, count(transaction_id) AS frequency,
             coalesce(sum(amount), 0) AS monetary, {snapshot} AS snapshot
      FROM {parsed_payments_sql(payments)} GROUP BY customer_id)
WHERE customer_id IS NOT NULL"""


CUSTOMER_RFM = f"SELECT * EXCLUDE (last_time) FROM ({rfm_sql('payments')})"

RFM_AT_SNAPSHOT = f"""
SELECT * EXCLUDE (last_time, snapshot) FROM ({rfm_sql("payments", "TIMESTAMP '2025-06-01 12:00:00'")})"""

RFM_SUMMARY = f"""
SELECT column_name AS metric, {SUMMARY_STATS}
FROM {unpivot_sql(pad_if_empty_sql(f"({CUSTOMER_RFM})"), RFM_COLUMNS)} GROUP BY column_name"""

_SEGMENTS = "[[10, 50, 300000], [60, 12, 60000], [240, 4, 15000]]::DOUBLE[][]"

_POINTS = f"""
SELECT customer_id, recency, frequency, monetary,
       [{", ".join(f"coalesce(nullif(stddev_pop({name}) OVER (), 0), 1)" for name in RFM_COLUMNS)}] AS unit
FROM ({CUSTOMER_RFM}) WHERE recency IS NOT NULL"""


def _nearest_centre_sql(centres: str) -> str:
    sq_distance = " + ".join(
        f"pow(({name} - c[{i}]) / unit[{i}], 2)"
        for i, name in enumerate(RFM_COLUMNS, start=1)
    )
    distances = f"[{sq_distance} FOR c IN {centres}]"
    return f"(list_position({distances}, list_min({distances})) - 1)::INT"


SEGMENT_PROFILES = f"""
SELECT cluster, count(*) AS customers, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
       avg(monetary) AS mean_monetary, (mean_frequency + mean_monetary) / 2 AS engagement,
       (row_number() OVER (ORDER BY engagement, cluster) = 1)::INT AS is_high_risk
FROM (SELECT *, {_nearest_centre_sql(_SEGMENTS)} AS cluster FROM ({_POINTS})) GROUP BY cluster"""

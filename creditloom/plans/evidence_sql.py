"""DuckDB reference queries that define the expected output of the Weight of Evidence jobs."""

from creditloom.columns import AMOUNT_COLUMNS, CATEGORY_COLUMNS
from creditloom.plans.exploration_sql import unpivot_sql
from creditloom.plans.features_sql import (
    TRAINING_FEATURES,
    TRAINING_MATRIX,
    parsed_payments_sql,
)


def _woe_sql(counts_query: str) -> str:
    return f"""
SELECT *, CASE WHEN e > 0 AND g > 0 THEN ln(e / g) ELSE 0 END AS woe, (e - g) * woe AS iv_term
FROM (SELECT *, events / sum(events) OVER w AS e, non_events / sum(non_events) OVER w AS g
      FROM ({counts_query}) WINDOW w AS (PARTITION BY feature))"""


_CLASS_COUNTS = "count(*) FILTER (is_high_risk = 1) AS events, count(*) FILTER (is_high_risk = 0) AS non_events"

_BIN_COUNTS = f"""
WITH cells AS MATERIALIZED (SELECT column_name AS feature, x, is_high_risk
                            FROM {unpivot_sql(f"({TRAINING_MATRIX})", TRAINING_FEATURES)}),
sorted AS (SELECT feature, list(x ORDER BY x) AS v, count(*) - 1 AS top, count(DISTINCT x) <= 5 AS single
           FROM cells WHERE x IS NOT NULL GROUP BY feature),
splits AS (SELECT feature, k,
                  [v[top * i // k + 1] + (v[(top * i + k - 1) // k + 1] - v[top * i // k + 1]) * (top * i % k / k)
                   FOR i IN range(k + 1)] AS edges
           FROM (SELECT *, unnest(range(2, 21)) AS k FROM sorted WHERE NOT single)),
candidates AS (SELECT feature, k, edges, 1 + len([e FOR e IN edges[2:k] IF e < x]) AS bin_no, {_CLASS_COUNTS}
               FROM cells JOIN splits USING (feature) WHERE x IS NOT NULL GROUP BY feature, k, edges, bin_no),
rates AS (SELECT feature, k, edges, list(events / (events + non_events) ORDER BY bin_no) AS r
          FROM candidates GROUP BY feature, k, edges),
chosen AS (SELECT feature, max(k) AS k FROM rates
           WHERE k = 2 OR (list_unique(edges) = k + 1 AND list_unique(r) = k
                           AND r IN (list_sort(r), list_reverse_sort(r)))
           GROUP BY feature)
SELECT feature, bin_no::INT AS bin_no, CASE WHEN bin_no < k THEN edges[bin_no + 1] END AS upper_edge,
       events, non_events, false AS single, CASE WHEN bin_no > 1 THEN edges[bin_no] END AS lower_edge
FROM candidates SEMI JOIN chosen USING (feature, k)
UNION ALL
SELECT feature, (rank() OVER (PARTITION BY feature ORDER BY x))::INT, x, {_CLASS_COUNTS}, true, NULL
FROM cells WHERE x IS NOT NULL AND feature IN (SELECT feature FROM sorted WHERE single) GROUP BY feature, x
UNION ALL
SELECT feature, 0, NULL, {_CLASS_COUNTS}, true, NULL FROM cells WHERE x IS NULL GROUP BY feature"""

_CATEGORY_COUNTS = f"""
SELECT column_name AS feature, x AS category, {_CLASS_COUNTS}, avg(is_high_risk) AS event_rate
FROM {unpivot_sql("payments JOIN risk_labels USING (customer_id)", CATEGORY_COLUMNS, "VARCHAR")}
WHERE is_high_risk IN (0, 1) GROUP BY column_name, x"""

_WOE_CTES = f"""
WITH bins AS MATERIALIZED ({_woe_sql(_BIN_COUNTS)}), categories AS MATERIALIZED ({_woe_sql(_CATEGORY_COUNTS)})"""


def _bin_woe_sql(name: str) -> str:
    return f"""coalesce((SELECT woe FROM bins WHERE feature = '{name}' AND CASE
        WHEN single THEN r.{name} IS NOT DISTINCT FROM upper_edge
        ELSE r.{name} > coalesce(lower_edge, '-inf') AND r.{name} <= coalesce(upper_edge, 'inf') END), 0) AS {name}"""


def _category_woe_sql(name: str) -> str:
    predicate = f"feature = '{name}' AND category IS NOT DISTINCT FROM r.{name}"
    return f"coalesce((SELECT woe FROM categories WHERE {predicate}), 0) AS {name}"


MONOTONIC_BINS = (
    f"{_WOE_CTES} SELECT feature, bin_no, upper_edge, events, non_events, woe FROM bins"
)

CATEGORY_WOE = f"SELECT * EXCLUDE (e, g) FROM ({_woe_sql(_CATEGORY_COUNTS)})"

WOE_TRAINING_MATRIX = f"""{_WOE_CTES}
SELECT transaction_id, {", ".join(map(_bin_woe_sql, TRAINING_FEATURES))} FROM ({TRAINING_MATRIX}) r"""

WOE_FEED = f"""{_WOE_CTES}
SELECT delivery_id, {", ".join([*map(_bin_woe_sql, AMOUNT_COLUMNS), *map(_category_woe_sql, CATEGORY_COLUMNS)])}
FROM {parsed_payments_sql("payment_feed")} r"""

INFORMATION_VALUES = f"""{_WOE_CTES}
SELECT feature, kind, count(*) AS bins, sum(iv_term) AS information_value,
       (row_number() OVER (ORDER BY round(information_value, 9) DESC, feature))::INT AS place,
       information_value >= 0.02 AS selected
FROM (SELECT feature, 'numeric' AS kind, iv_term FROM bins
      UNION ALL SELECT feature, 'category', iv_term FROM categories)
GROUP BY feature, kind"""

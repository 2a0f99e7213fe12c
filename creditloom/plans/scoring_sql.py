"""DuckDB reference queries for the expected output of the scoring jobs."""

from creditloom.columns import ENGINEERED_FEATURES
from creditloom.plans.exploration_sql import unpivot_sql
from creditloom.plans.features_sql import CUSTOMER_AGGREGATES, calendar_features_sql
from creditloom.plans.ingestion_sql import VALIDATED_REQUESTS
from creditloom.plans.labelling_sql import rfm_sql

VALID_REQUESTS = f"FROM ({VALIDATED_REQUESTS}) WHERE is_valid"


def latest_model_sql(condition: str = "stage = 'Production'") -> str:
    """Build a query for the latest version of ``best_model`` that matches ``condition``."""
    return f"FROM model_versions WHERE model_name = 'best_model' AND {condition} ORDER BY version_id DESC LIMIT 1"


def _model_inputs_sql(features_query: str, key: str, models_query: str) -> str:
    return f"""
SELECT {key}, version_id, feature, x IS NULL AS was_filled, weight, (coalesce(x, fill) - centre) / spread AS z
FROM {unpivot_sql(f"({features_query})", ENGINEERED_FEATURES)}
JOIN (SELECT version_id, unnest(inputs, recursive := true) FROM ({models_query})) ON feature = column_name"""


def scores_sql(features_query: str, key: str, models_query: str) -> str:
    """Build a query that scores each row of ``features_query`` with each model in ``models_query``.

    Rows must have the eight engineered features. The output is (``key``, version_id, risk_probability, risk_label).
    """
    return f"""
WITH RECURSIVE inputs AS MATERIALIZED ({_model_inputs_sql(features_query, key, models_query)}),
nodes AS MATERIALIZED (SELECT version_id, unnest(nodes, recursive := true) FROM ({models_query})),
walk AS (
    SELECT {key}, version_id, tree_no, node_no
    FROM (SELECT DISTINCT {key}, version_id FROM inputs) JOIN nodes USING (version_id) WHERE node_no = 0
    UNION ALL
    SELECT {key}, version_id, tree_no, CASE WHEN z <= threshold THEN left_no ELSE right_no END
    FROM walk JOIN nodes USING (version_id, tree_no, node_no) JOIN inputs USING ({key}, version_id, feature)
    WHERE leaf IS NULL),
leaves AS (SELECT {key}, version_id, sum(leaf) AS total, avg(leaf) AS mean
           FROM walk JOIN nodes USING (version_id, tree_no, node_no) GROUP BY ALL),
linear AS (SELECT {key}, version_id, sum(weight * z ORDER BY feature) AS total FROM inputs GROUP BY ALL)
SELECT {key}, version_id,
       CASE family WHEN 'random_forest' THEN leaves.mean
                   WHEN 'boosted_trees' THEN 1 / (1 + exp(-(intercept + leaves.total)))
                   ELSE 1 / (1 + exp(-(intercept + linear.total))) END AS risk_probability,
       (risk_probability > 0.5)::INT AS risk_label
FROM linear LEFT JOIN leaves USING ({key}, version_id)
JOIN (SELECT version_id, family, intercept FROM ({models_query})) USING (version_id)"""


VERSIONED_REQUEST_SCORES = f"""
SELECT request_id, make_timestamp(epoch_us(received_at)) AS received_at, customer_id, version_id,
       risk_probability, risk_label
FROM ({scores_sql(VALID_REQUESTS, "request_id", latest_model_sql())})
JOIN ({VALID_REQUESTS}) USING (request_id) JOIN score_requests USING (request_id)"""

REQUEST_SCORES = (
    f"SELECT * EXCLUDE (received_at, version_id) FROM ({VERSIONED_REQUEST_SCORES})"
)

CUSTOMER_SCORES = scores_sql(
    f"""SELECT *, {calendar_features_sql("last_time")}
        FROM ({CUSTOMER_AGGREGATES}) JOIN ({rfm_sql("payments")}) USING (customer_id)""",
    "customer_id",
    latest_model_sql(),
)

PROMOTION_EFFECTS = f"""
SELECT request_id, p.risk_probability AS production_probability, s.risk_probability AS staging_probability,
       p.risk_label AS production_label, s.risk_label AS staging_label, p.risk_label != s.risk_label AS labels_differ
FROM ({scores_sql(VALID_REQUESTS, "request_id", latest_model_sql())}) p
JOIN ({scores_sql(VALID_REQUESTS, "request_id", latest_model_sql("stage = 'Staging'"))}) s USING (request_id)"""

_LOGISTIC_MODEL = latest_model_sql(
    "stage = 'Production' AND family = 'logistic_regression'"
)

HIGH_RISK_REASONS = f"""
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY weight * z DESC, feature))::INT AS place,
       feature, weight * z AS contribution, was_filled, risk_probability
FROM ({_model_inputs_sql(VALID_REQUESTS, "request_id", _LOGISTIC_MODEL)})
JOIN ({scores_sql(VALID_REQUESTS, "request_id", _LOGISTIC_MODEL)}) USING (request_id)
WHERE risk_label = 1 QUALIFY place <= 3"""

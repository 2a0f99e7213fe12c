"""DuckDB reference queries for the exact evaluation jobs."""

from creditloom.plans.features_sql import TRAINING_MATRIX
from creditloom.plans.scoring_sql import scores_sql

_VALID_SCORES = """
SELECT *, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start
FROM past_scores WHERE NOT isnan(score) AND outcome IN (0, 1)"""


def _metrics_sql(scores_query: str, group_cols: str) -> str:
    """Build a per-group metrics query. ROC AUC uses the Mann-Whitney statistic on the positives' average ranks."""
    return f"""
SELECT {group_cols}, count(*) AS row_count,
       count(*) FILTER (score > 0.5 AND outcome = 1) AS tp, count(*) FILTER (score > 0.5 AND outcome = 0) AS fp,
       count(*) FILTER (score <= 0.5 AND outcome = 0) AS tn, count(*) FILTER (score <= 0.5 AND outcome = 1) AS fn,
       tp + fn AS positives, fp + tn AS negatives, (tp + tn) / row_count AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       (sum(average_rank * outcome) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score) + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2
                AS average_rank
      FROM ({scores_query}))
GROUP BY {group_cols}"""


RUN_CONFUSION_METRICS = f"""
SELECT run_name, tp, fp, tn, fn, accuracy, "precision", recall, f1 FROM ({_metrics_sql(_VALID_SCORES, "run_name")})"""

RUN_LEADERBOARD = f"""
SELECT run_name, positives, negatives, roc_auc,
       roc_auc IS NOT NULL AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, first_id) = 1 AS is_best
FROM ({_metrics_sql(_VALID_SCORES, "run_name")})
JOIN (SELECT run_name, min(score_id) AS first_id FROM ({_VALID_SCORES}) GROUP BY run_name) USING (run_name)"""

RUN_ROC_CURVES = f"""
WITH steps AS (SELECT run_name, score, sum(outcome) AS up, sum(1 - outcome) AS across FROM ({_VALID_SCORES}) GROUP BY ALL),
points AS (
    SELECT run_name, score AS threshold, (sum(up) OVER w)::BIGINT AS tp, (sum(across) OVER w)::BIGINT AS fp FROM steps
    WINDOW w AS (PARTITION BY run_name ORDER BY score DESC)
    QUALIFY row_number() OVER w = 1 OR [up, across] IS DISTINCT FROM lead([up, across]) OVER w
    UNION ALL SELECT DISTINCT run_name, 'inf'::DOUBLE, 0, 0 FROM steps)
SELECT run_name, row_number() OVER (PARTITION BY run_name ORDER BY threshold DESC) - 1 AS point_no, threshold, tp, fp,
       tp / nullif(max(tp) OVER (PARTITION BY run_name), 0) AS tpr,
       fp / nullif(max(fp) OVER (PARTITION BY run_name), 0) AS fpr
FROM points"""

MONTHLY_RUN_METRICS = f"""
SELECT run_name, month_start, row_count, accuracy, "precision", recall, f1, roc_auc
FROM ({_metrics_sql(_VALID_SCORES, "run_name, month_start")})"""

_BACKTEST_SCORES = f"""
SELECT version_id, risk_probability AS score, is_high_risk AS outcome
FROM ({scores_sql("SELECT DISTINCT * FROM matrix", "transaction_id", "FROM model_versions")})
JOIN matrix USING (transaction_id)"""

MODEL_BACKTESTS = f"""
WITH matrix AS MATERIALIZED ({TRAINING_MATRIX})
SELECT version_id, family, coalesce(COLUMNS(['row_count', 'accuracy', 'precision', 'recall', 'f1']), 0), roc_auc
FROM model_versions LEFT JOIN ({_metrics_sql(_BACKTEST_SCORES, "version_id")}) USING (version_id)"""

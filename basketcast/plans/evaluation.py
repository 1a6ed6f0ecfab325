"""Evaluation jobs on model-free stand-in scores.

Every active-panel row gives label ``has_purchased``, score ``rolling_3month`` and the
rule prediction "bought within the last three months but not last month", so the
metric jobs can be checked without a fitted model.  The same operators evaluate a
model's held-out predictions in :mod:`basketcast.plans.training`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import metrics
from basketcast.plans.common import ShopPlan
from basketcast.plans.features import FEATURE_PREFIX

SCORES_CTE = (
    "sc AS (SELECT rolling_3month AS score, SUM(has_purchased) AS pos, SUM(1 - has_purchased) AS neg "
    "FROM feat GROUP BY rolling_3month), "
    "tot AS (SELECT SUM(pos) AS p, SUM(neg) AS n FROM sc), "
    "cum AS (SELECT score, pos, neg, SUM(pos) OVER (ORDER BY score DESC) AS cp, "
    "SUM(neg) OVER (ORDER BY score DESC) AS cn, row_number() OVER (ORDER BY score DESC) AS i, "
    "LEAD(pos) OVER (ORDER BY score DESC) AS next_pos, LEAD(neg) OVER (ORDER BY score DESC) AS next_neg FROM sc)"
)
RULE_CTE = (
    "rule AS (SELECT has_purchased AS actual, CASE WHEN rolling_3month > 0 AND prev_month_purchase = 0 "
    "THEN 1 ELSE 0 END AS predicted FROM feat), "
    "cm AS (SELECT a.actual, p.predicted, CAST(COUNT(r.actual) AS BIGINT) AS n FROM (VALUES (0), (1)) a(actual) "
    "CROSS JOIN (VALUES (0), (1)) p(predicted) LEFT JOIN rule r ON r.actual = a.actual AND r.predicted = p.predicted "
    "GROUP BY a.actual, p.predicted), "
    "q AS (SELECT SUM(CASE WHEN actual = 1 AND predicted = 1 THEN n END) AS tp, "
    "SUM(CASE WHEN actual = 0 AND predicted = 1 THEN n END) AS fp, "
    "SUM(CASE WHEN actual = 1 AND predicted = 0 THEN n END) AS fn, "
    "SUM(CASE WHEN actual = 0 AND predicted = 0 THEN n END) AS tn FROM cm)"
)
EVAL_PREFIX = f"{FEATURE_PREFIX}, {SCORES_CTE}, {RULE_CTE}"

ROC_CURVE_SQL = (
    f"{EVAL_PREFIX} SELECT score AS threshold, CASE WHEN n > 0 THEN cn / n END AS fpr, "
    "CASE WHEN p > 0 THEN cp / p END AS tpr FROM cum, tot "
    "UNION ALL SELECT NULL, CASE WHEN n > 0 THEN 0.0 END, CASE WHEN p > 0 THEN 0.0 END FROM tot"
)
ROC_CURVE_DROPPED_SQL = (
    f"{EVAL_PREFIX} SELECT score AS threshold, CASE WHEN n > 0 THEN cn / n END AS fpr, "
    "CASE WHEN p > 0 THEN cp / p END AS tpr FROM cum, tot "
    "WHERE i = 1 OR next_pos IS NULL OR pos <> next_pos OR neg <> next_neg "
    "UNION ALL SELECT NULL, CASE WHEN n > 0 THEN 0.0 END, CASE WHEN p > 0 THEN 0.0 END FROM tot"
)
# Mann-Whitney form: the chance a positive outscores a negative, ties counted half.
ROC_AUC_SQL = (
    f"{EVAL_PREFIX}, below AS (SELECT score, pos, neg, COALESCE(SUM(neg) OVER (ORDER BY score "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM sc) "
    "SELECT CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN SUM(pos * (nb + 0.5 * neg)) / (SUM(pos) * SUM(neg)) END "
    "AS auc FROM below"
)
ROC_AUC_BINNED_SQL = ROC_AUC_SQL
AVERAGE_PRECISION_SQL = (
    f"{EVAL_PREFIX} SELECT CASE WHEN MAX(p) > 0 THEN SUM(pos / p * cp / (cp + cn)) END AS ap FROM cum, tot"
)
CONFUSION_MATRIX_SQL = f"{EVAL_PREFIX} SELECT actual, predicted, n FROM cm"
RULE_BASELINE_EVAL_SQL = (
    f"{EVAL_PREFIX} SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, "
    "CAST(tn AS BIGINT) AS tn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision, "
    "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall, "
    "CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0 END AS accuracy FROM q"
)
CLASSIFICATION_REPORT_SQL = f"""{EVAL_PREFIX},
r AS (SELECT
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
  tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS total,
  CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0 END AS acc FROM q),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
               CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0 FROM r)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, CAST(total AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(total AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN total > 0 THEN (p0 * s0 + p1 * s1) / total ELSE 0 END,
  CASE WHEN total > 0 THEN (r0 * s0 + r1 * s1) / total ELSE 0 END,
  CASE WHEN total > 0 THEN (f0 * s0 + f1 * s1) / total ELSE 0 END, CAST(total AS BIGINT) FROM f"""


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return ShopPlan(spark, base_dir).stand_in_scores()


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points, one per distinct stand-in score, plus the origin."""
    return metrics.roc_curve(_scores(spark, base_dir))


def roc_curve_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points without collinear intermediate points."""
    return metrics.roc_curve(_scores(spark, base_dir), drop_intermediate=True)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in scores."""
    return metrics.roc_auc(_scores(spark, base_dir))


def roc_auc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of the stand-in scores from a curve of at most 1000 thresholds."""
    return metrics.roc_auc_binned(_scores(spark, base_dir), bins=1000)


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step-wise area under the precision-recall curve of the stand-in scores."""
    return metrics.average_precision(_scores(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against rule-predicted class counts."""
    return metrics.confusion_matrix(_scores(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the rule, with averages."""
    return metrics.classification_report(metrics.confusion_matrix(_scores(spark, base_dir)))


def rule_baseline_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, precision, recall and accuracy of the model-free rule."""
    return metrics.binary_summary(metrics.confusion_matrix(_scores(spark, base_dir)))

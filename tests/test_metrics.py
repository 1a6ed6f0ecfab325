"""Metric operators on a six-row score fixture worked by hand."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from basketcast.operators import metrics

SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.3, 0), (0.1, 0)]


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame(SCORES, "score double, label int")
    return df.selectExpr("score", "label", "CAST(score > 0.5 AS INT) AS prediction")


def curve(df):
    return sorted(
        ((r.threshold if r.threshold is not None else 9.0), round(r.fpr, 6), round(r.tpr, 6)) for r in df.collect()
    )


def test_roc_curve_points(scored):
    got = curve(metrics.roc_curve(scored))
    want = sorted(
        [
            (9.0, 0.0, 0.0),
            (0.9, 0.0, round(1 / 3, 6)),
            (0.8, round(1 / 3, 6), round(2 / 3, 6)),
            (0.4, round(1 / 3, 6), 1.0),
            (0.3, round(2 / 3, 6), 1.0),
            (0.1, 1.0, 1.0),
        ]
    )
    assert got == want


def test_drop_intermediate_removes_only_collinear_point(scored):
    full = {t for t, _, _ in curve(metrics.roc_curve(scored))}
    dropped = {t for t, _, _ in curve(metrics.roc_curve(scored, drop_intermediate=True))}
    assert full - dropped == {0.3}


def test_auc_and_average_precision(scored):
    auc = metrics.roc_auc(scored).collect()[0].auc
    assert auc == pytest.approx(0.833333, abs=1e-6)
    assert metrics.average_precision(scored).collect()[0].ap == pytest.approx(0.805556, abs=1e-6)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    assert auc == pytest.approx(evaluator.evaluate(scored.selectExpr("score", "CAST(label AS DOUBLE) AS label")))
    assert metrics.roc_auc_binned(scored).collect()[0].auc == pytest.approx(auc, rel=0.02)


def test_confusion_and_report(scored):
    cm = {(r.actual, r.predicted): r.n for r in metrics.confusion_matrix(scored).collect()}
    assert cm == {(1, 1): 2, (0, 1): 1, (1, 0): 1, (0, 0): 2}
    report = {r.label: r for r in metrics.classification_report(metrics.confusion_matrix(scored)).collect()}
    for label in ("0", "1", "accuracy", "macro avg", "weighted avg"):
        assert report[label].precision == pytest.approx(2 / 3)
        assert report[label].recall == pytest.approx(2 / 3)
        assert report[label].f1 == pytest.approx(2 / 3)
    assert report["accuracy"].support == 6


def test_empty_class_gives_null(spark):
    only_pos = spark.createDataFrame([(0.5, 1), (0.7, 1)], "score double, label int")
    assert metrics.roc_auc(only_pos).collect()[0].auc is None
    only_neg = spark.createDataFrame([(0.5, 0)], "score double, label int")
    assert metrics.average_precision(only_neg).collect()[0].ap is None

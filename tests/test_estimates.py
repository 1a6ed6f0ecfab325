"""Queries without a fixed answer, checked against exact or brute-force versions."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from basketcast.plans import training
from tests.oracle import data_dir


def test_holdout_auc_matches_evaluator_and_beats_chance(spark):
    base = data_dir("sf0.001")
    scored = training.predict_scores(spark, base)
    metrics = {(r.metric, r.class_label): r.value for r in training.holdout_evaluation(spark, base).collect()}
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0)
    expected = evaluator.evaluate(scored.select("probability", F.col("has_purchased").cast("double").alias("label")))
    assert metrics[("roc_auc", None)] == pytest.approx(expected, abs=1e-9)
    assert metrics[("roc_auc", None)] > 0.6
    assert metrics[("support", "accuracy")] == scored.count()

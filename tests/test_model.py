"""Properties of the fitted classifier and of scoring with a published version."""

from __future__ import annotations

import subprocess

import pytest
from pyspark.sql import functions as F
from basketcast.operators.features import FEATURES
from basketcast.plans import training
from basketcast.plans.common import ShopPlan
from tests.oracle import data_dir
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def pub(spark, base):
    return training.published(spark, base)


def test_published_version_is_reused(spark, base, pub):
    again = training.published(spark, base)
    assert again.folder == pub.folder


def test_probabilities_and_predictions(spark, base, pub):
    scored = training.predict_scores(spark, base)
    bad = scored.where(
        (F.col("probability") < 0)
        | (F.col("probability") > 1)
        | (F.col("prediction") != (F.col("probability") > 0.5).cast("int"))
    )
    assert scored.count() > 0 and bad.count() == 0


def test_predictions_stay_with_their_version(spark, base, tmp_path):
    """New rows in place shift the id codes; the published model keeps its own."""
    folder = str(tmp_path / "shop")
    for name in ("customers", "products", "order_headers", "order_details"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = {tuple(r) for r in training.predict_scores(spark, folder).collect()}
    lines = spark.read.parquet(f"{base}/order_details.parquet")
    lines.where("product_id % 2 = 0").write.mode("overwrite").parquet(f"{folder}/order_details.parquet")
    assert before and {tuple(r) for r in training.predict_scores(spark, folder).collect()} == before


def test_remote_inputs_do_not_depend_on_the_working_directory(monkeypatch, tmp_path):
    here = training.fingerprint("s3a://shop/tables")
    monkeypatch.chdir(tmp_path)
    assert training.fingerprint("s3a://shop/tables") == here


def test_importances_sum_to_one(spark, base, pub):
    rows = training.feature_importance(spark, base).collect()
    assert len(rows) == 7
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert sorted(r.rank for r in rows) == list(range(1, 8))


def test_saved_model_predicts_the_same(spark, base):
    rows = training.model_roundtrip(spark, base)
    assert rows.count() > 0
    assert rows.where(~F.col("same")).count() == 0


def test_tree_nodes_reach_requested_depth(spark, base, pub):
    nodes = training.tree_nodes(spark, base, tree_id=0, max_depth=2)
    depths = {r.depth for r in nodes.collect()}
    assert 0 in depths and max(depths) <= 2


def test_publishing_leaves_no_shuffled_rows(spark, base):
    """Each step's shuffled rows are gone when the step ends."""
    def shuffled():
        found = subprocess.run(["find", *{str(d) for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()}, "-name", "shuffle_*.data"], capture_output=True, text=True)
        return set(found.stdout.split())

    before = shuffled()
    training.prepare_training_data(spark, base)
    assert not shuffled() - before


def test_both_models_score_the_rows_without_a_join(spark, base):
    assert "Join" not in plan_text(training.model_roundtrip(spark, base))


def test_published_feature_table_is_typed_and_whole(spark, base, pub):
    table = spark.read.parquet(f"{pub.folder}/features")
    assert table.dtypes == ShopPlan(spark, base).feature_table.dtypes
    assert table.count() == 12 * pub.month_sets.count() > 0

"""Training jobs: prepare the feature table, fit, tune, evaluate and publish.

A published version is one folder with everything scoring needs, written together so
that a scorer never mixes a model with another run's encoders or history:

  <version>/history/      active panel as CSV with header (the scoring history)
  <version>/month_sets/   the same history as each pair's set of purchase months
                          (Parquet), which scoring joins directly
  <version>/encoders/     customer, product and pair dictionaries (Parquet)
  <version>/features/     the feature table (Parquet, an eighth of its size as compressed text)
  <version>/class_counts/ dense and active class counts (the panel report)
  <version>/model/        the fitted PipelineModel
  <version>/holdout/      the held-out rows as the model scored them, with its own codes
  <version>/evaluation/   held-out metrics
  <version>/options/      feature and model options (JSON)

The version is registered only after all parts are written.
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import encoding, metrics, model, panel, sampling
from basketcast.operators.features import FEATURES, LABEL
from basketcast.plans import sampling as sampling_plan
from basketcast.plans.common import ShopPlan
from basketcast.plans.features import FEATURE_PREFIX
from basketcast.session import freed_shuffles, new_folder
from basketcast.sources import files

log = logging.getLogger(__name__)

DEFAULT_PARAMS = model.TreeParams()
MAX_BINS = 64
FORMAT_VERSION = 6

PREPARED_COLUMNS = [
    "customer_id",
    "product_id",
    "order_month",
    "has_purchased",
    "customer_code",
    "product_code",
    "pair_code",
    "month_sin",
    "month_cos",
    "prev_month_purchase",
    "rolling_3month",
]
HOLDOUT_COLUMNS = ["customer_id", "product_id", "order_month", LABEL, "probability", "prediction"]
PREPARE_TRAINING_DATA_SQL = f"{FEATURE_PREFIX} SELECT {', '.join(PREPARED_COLUMNS)} FROM ft"


@dataclass
class Published:
    folder: str
    model: PipelineModel
    encoders: encoding.Encoders
    history: DataFrame
    month_sets: DataFrame
    options: dict


def class_count_report(plan: ShopPlan) -> DataFrame:
    """Class counts before (dense panel, closed form) and after the active-pair filter."""
    shop = plan.shop
    dense = panel.dense_class_counts(shop.customers, shop.products, plan.pair_months)
    active = panel.class_counts(plan.active_panel)
    return dense.select(F.lit("dense").alias("panel"), "has_purchased", "n").unionByName(
        active.select(F.lit("active").alias("panel"), "has_purchased", "n")
    )


def write_prepared(plan: ShopPlan, folder: str) -> DataFrame:
    """Write history, encoders, feature table and class counts; return the feature table."""
    # In key order, in which the text of neighbouring rows compresses best.
    files.write_history_csv(panel.expand_months(plan.coded_pairs), f"{folder}/history")
    files.write_table(plan.pair_months, f"{folder}/month_sets")
    encoding.write_encoders(plan.encoders, f"{folder}/encoders")
    table = plan.feature_table
    files.write_table(table, f"{folder}/features")
    counts = class_count_report(plan)
    counts.write.mode("overwrite").parquet(f"{folder}/class_counts")
    for r in counts.collect():
        log.info("class count %s panel, has_purchased=%s: %s", r["panel"], r["has_purchased"], r["n"])
    return table


def prepare_training_data(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Encoded training feature table of every month of every bought pair; publishes
    the history, the encoders, the table itself and the class-count report in ``folder``,
    overwriting earlier ones (by default in a new workspace folder)."""
    plan = ShopPlan(spark, base_dir)
    with freed_shuffles(spark):
        table = write_prepared(plan, folder or new_folder(spark, "prepared"))
    return table.select(*PREPARED_COLUMNS)


def fingerprint(base_dir: str, include_current: bool = True) -> str:
    """The key under which versions for these tables and this kind of history are registered.

    Model parameters are no part of it: the newest version serves, however it was tuned.
    """
    text = json.dumps(
        {
            "input": base_dir if "://" in base_dir else os.path.abspath(base_dir),
            "include_current": include_current,
            "format": FORMAT_VERSION,
        },
        sort_keys=True,
    )
    return hashlib.sha1(text.encode()).hexdigest()


def split_rows(plan: ShopPlan) -> DataFrame:
    return sampling_plan.split(plan)


def fit_on_split(plan: ShopPlan, split: DataFrame, params: model.TreeParams) -> PipelineModel:
    train = split.where(~F.col("is_test"))
    weight = sampling.class_weight(split).collect()[0]["pos_weight"]
    return model.fit(train, params, MAX_BINS, pos_weight=weight)


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """ROC AUC, average precision and the classification report of scored test rows,
    as (metric, class_label, value) rows."""
    rows = scored.select(
        F.col(LABEL).alias("label"), F.col("probability").alias("score"), F.col("prediction").alias("prediction")
    )
    auc = metrics.roc_auc(rows).select(F.lit("roc_auc").alias("metric"), F.lit(None).cast("string").alias("class_label"), F.col("auc").alias("value"))
    ap = metrics.average_precision(rows).select(F.lit("average_precision").alias("metric"), F.lit(None).cast("string").alias("class_label"), F.col("ap").alias("value"))
    report = metrics.classification_report(metrics.confusion_matrix(rows))
    parts = [auc, ap]
    for col in ("precision", "recall", "f1", "support"):
        parts.append(report.select(F.lit(col).alias("metric"), F.col("label").alias("class_label"), F.col(col).cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish(
    spark: SparkSession,
    base_dir: str,
    params: model.TreeParams | None = None,
    include_current: bool = True,
    plan: ShopPlan | None = None,
    split: DataFrame | None = None,
) -> str:
    """Retrain on the current tables and publish a complete new version, which request
    scoring uses from then on.

    Without ``params`` the new version keeps those of the version in use, so that a tuned
    model stays tuned.  ``include_current=False`` trains on the leak-free rolling mean (the
    three months before the labelled one); scoring with that version uses the same
    definition.  ``plan`` and ``split`` save the work of a caller who has them already.
    """
    with freed_shuffles(spark):
        params = params or params_in_use(spark, base_dir, include_current)
        plan = plan or ShopPlan(spark, base_dir, include_current)
        folder = new_folder(spark, "versions")
        write_prepared(plan, folder)
        split = split_rows(plan) if split is None else split
        fitted = fit_on_split(plan, split, params)
        fitted.write().overwrite().save(f"{folder}/model")
        # Written once: every metric below reads the scored rows instead of scoring again.
        scored = model.predict(fitted, split.where(F.col("is_test"))).select(*HOLDOUT_COLUMNS)
        scored.write.mode("overwrite").parquet(f"{folder}/holdout")
        holdout_metrics(spark.read.parquet(f"{folder}/holdout")).write.mode("overwrite").parquet(f"{folder}/evaluation")
        options = {
            "params": model.params_row(params),
            "include_current": include_current,
            "max_bins": MAX_BINS,
            "input": base_dir,
        }
        spark.createDataFrame([(json.dumps(options, sort_keys=True),)], "options string").write.mode("overwrite").json(
            f"{folder}/options"
        )
        files.register_version(spark, fingerprint(base_dir, include_current), folder, options)
        return folder


def load_published(spark: SparkSession, folder: str) -> Published:
    options = json.loads(spark.read.json(f"{folder}/options").collect()[0]["options"])
    return Published(
        folder=folder,
        model=PipelineModel.load(f"{folder}/model"),
        encoders=encoding.read_encoders(spark, f"{folder}/encoders"),
        history=files.read_history_csv(spark, f"{folder}/history"),
        month_sets=spark.read.parquet(f"{folder}/month_sets"),
        options=options,
    )


def params_in_use(spark: SparkSession, base_dir: str, include_current: bool = True) -> model.TreeParams:
    """Parameters of the version that scoring uses; the defaults when there is none."""
    options = files.latest_options(spark, fingerprint(base_dir, include_current))
    return model.TreeParams(**options["params"]) if options else DEFAULT_PARAMS


def published(spark: SparkSession, base_dir: str, include_current: bool = True) -> Published:
    """The newest published version for these tables, training one first when none exists."""
    folder = files.latest_version(spark, fingerprint(base_dir, include_current))
    if folder is None:
        folder = publish(spark, base_dir, None, include_current)
    return load_published(spark, folder)


def retrain_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retrain on current data and publish model, encoders, history and options as one
    new version; returns the version's held-out metrics."""
    folder = publish(spark, base_dir)
    return spark.read.parquet(f"{folder}/evaluation").select(
        F.lit(folder).alias("version"), "metric", "class_label", "value"
    )


def train_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the boosted-tree classifier on the training rows; one row per tree."""
    plan = ShopPlan(spark, base_dir)
    fitted = fit_on_split(plan, split_rows(plan), DEFAULT_PARAMS)
    return model.tree_summary(fitted, spark)


def predict_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive-class probability and class of every row held out when the published
    model was trained.  Tables that changed since then have no effect until the next
    retraining, so a model never meets another run's id codes."""
    return spark.read.parquet(f"{published(spark, base_dir).folder}/holdout")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised importance of the seven features in the published model."""
    return model.feature_importance(published(spark, base_dir).model, spark)


def holdout_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC, average precision and classification report on the held-out rows."""
    return holdout_metrics(predict_scores(spark, base_dir))


def tree_nodes(spark: SparkSession, base_dir: str, tree_id: int = 0, max_depth: int = 3) -> DataFrame:
    """Nodes of one tree of the published model down to ``max_depth``, read from the
    saved model's node table: depth, split feature and threshold, gain, prediction."""
    pub = published(spark, base_dir)
    last = len(pub.model.stages) - 1
    data = spark.read.parquet(f"{pub.folder}/model/stages/{last}_{pub.model.stages[last].uid}/data")
    nodes = data.where(F.col("treeID") == tree_id).select("nodeData.*")
    children = nodes.select(F.explode(F.array("leftChild", "rightChild")).alias("id")).where("id >= 0")
    level = nodes.join(children, "id", "left_anti").select("id", F.lit(0).alias("depth"))
    levels = [level]
    for d in range(1, max_depth + 1):
        level = (
            nodes.join(level.select("id"), "id")
            .select(F.explode(F.array("leftChild", "rightChild")).alias("id"))
            .where("id >= 0")
            .select("id", F.lit(d).alias("depth"))
        )
        levels.append(level)
    depths = levels[0]
    for lv in levels[1:]:
        depths = depths.unionByName(lv)
    names = F.array(*[F.lit(n) for n in FEATURES])
    # The trees split between numbered bins; a node tells the feature's value there.
    edges = F.element_at(F.lit(pub.model.stages[0].getSplitsArray()), F.col("split.featureIndex") + 1)
    first_right = F.floor(F.element_at(F.col("split.leftCategoriesOrThreshold"), 1)).cast("int") + 1
    leaf = F.col("leftChild") < 0
    return nodes.join(depths, "id").select(
        F.lit(tree_id).alias("tree_id"),
        F.col("id").alias("node_id"),
        "depth",
        leaf.alias("is_leaf"),
        F.when(~leaf, F.element_at(names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(~leaf & (F.col("split.numCategories") < 0), F.element_at(edges, first_right + 1)).alias("threshold"),
        F.when(~leaf & (F.col("split.numCategories") >= 0), F.col("split.leftCategoriesOrThreshold")).alias("left_categories"),
        F.when(~leaf, F.col("gain")).alias("gain"),
        F.col("prediction"),
        F.when(~leaf, F.col("leftChild")).alias("left_child"),
        F.when(~leaf, F.col("rightChild")).alias("right_child"),
    )


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, save to a new versioned folder, load in a fresh read, and compare both
    models' predictions on every held-out row."""
    plan = ShopPlan(spark, base_dir)
    split = split_rows(plan)
    fitted = fit_on_split(plan, split, DEFAULT_PARAMS)
    folder = new_folder(spark, "models")
    fitted.write().overwrite().save(folder)
    loaded = PipelineModel.load(folder)
    test = split.where(F.col("is_test")).select("customer_id", "product_id", "order_month", *FEATURES)
    # The loaded model scores the rows that the saved one has scored, so they need no join.
    saved = model.predict(fitted, test).withColumnsRenamed({"probability": "probability_saved", "prediction": "_ps"})
    both = model.predict(loaded, saved).withColumnsRenamed({"probability": "probability_loaded", "prediction": "_pl"})
    same = F.coalesce((F.col("probability_saved") == F.col("probability_loaded")) & (F.col("_ps") == F.col("_pl")), F.lit(False))
    return both.select("customer_id", "product_id", "order_month", "probability_saved", "probability_loaded", same.alias("same"))

"""Honest tests of the classifier: on a later year, and with ids as plain categories."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import category_rates, encoding, features, metrics, model, orders, panel, sampling
from basketcast.operators.features import FEATURES, LABEL
from basketcast.operators.panel import PAIR
from basketcast.plans import sampling as sampling_plan
from basketcast.plans.common import ShopPlan
from basketcast.plans.sampling import SAMPLING_PREFIX
from basketcast.plans.training import DEFAULT_PARAMS, MAX_BINS, split_rows
from basketcast.session import materialize
from basketcast.sources.tables import Shop

log = logging.getLogger(__name__)

TEST_YEAR = 2024
_KEY = [*PAIR, "order_month"]
_RATE_FEATURES = [*category_rates.CATEGORIES, "month_sin", "month_cos", "prev_month_purchase", "rolling_3month"]

_RATE_SQL = (
    "(SELECT AVG(t.has_purchased) FROM folds t WHERE {same} AND (f.fold IS NULL OR t.fold <> f.fold)) AS {name}"
)
CATEGORY_RATES_SQL = (
    f"{SAMPLING_PREFIX}, f AS (SELECT s.customer_id, s.product_id, s.order_month, s.has_purchased, s.is_test, t.fold "
    "FROM split s LEFT JOIN folds t USING (customer_id, product_id, order_month)) SELECT f.*, "
    + ", ".join(
        _RATE_SQL.format(name=name, same=" AND ".join(f"t.{c} = f.{c}" for c in ids))
        for name, ids in category_rates.CATEGORIES.items()
    )
    + " FROM f"
)


def auc(scored: DataFrame, label: str, score: str) -> float | None:
    """Exact ROC AUC of a column of scores; one number reaches the driver."""
    return metrics.roc_auc(scored, label, score).first()["auc"]


def train_on_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the stratified split with its out-of-fold rates; test rows also with the
    probability given by a classifier that knows ids only through these rates."""
    plan = ShopPlan(spark, base_dir)
    split = split_rows(plan)
    folds = sampling.cv_folds(split.where("NOT is_test"), sampling_plan.FOLDS, sampling_plan.FOLD_SEED)
    rows = folds.unionByName(split.where("is_test").withColumn("fold", F.lit(None).cast("int")))
    rated = materialize(category_rates.with_category_rates(rows, sampling_plan.FOLDS), spark, "category_rates")
    rates = list(category_rates.CATEGORIES)
    known = rated.fillna(category_rates.UNSEEN, rates)
    names = [*_KEY, LABEL, "is_test", "fold", *rates]
    train, test = rated.where("NOT is_test"), known.where("is_test")
    if train.isEmpty():
        return rated.select(*names, F.lit(None).cast("double").alias("probability"))
    fitted = model.fit(known.where("NOT is_test"), DEFAULT_PARAMS, MAX_BINS, features=_RATE_FEATURES)
    scored = materialize(model.predict(fitted, test).select(*_KEY, "probability"), spark, "category_scores")
    result = rated.select(*names).join(scored, _KEY, "left")
    log.info("ROC AUC on the test rows: %s", auc(result.where("is_test"), LABEL, "probability"))
    return result


def year_histories(shop: Shop, year: int) -> DataFrame:
    """Pairs bought before ``year``, with the months in which they were bought up to two
    years before it (``earlier``), in the year before (``last``) and in it (``later``)."""
    dated = orders.dated_orders(shop.order_headers)
    last, this, after = (F.make_date(F.lit(y), F.lit(1), F.lit(1)) for y in (year - 1, year, year + 1))
    day = F.col("order_date")
    periods = {"earlier": day < last, "last": (day >= last) & (day < this), "later": day >= this}
    pairs = panel.bought_months(dated.where(day < after), shop.order_details, periods)
    return orders.of_known(pairs.where((F.size("earlier") > 0) | (F.size("last") > 0)), shop.customers, shop.products)


def forecast_rows(coded: DataFrame, history: Column, year: str) -> DataFrame:
    """Twelve feature rows per coded pair with the months ``history``, and ``bought``: whether
    the pair was bought in that month of the ``year`` to forecast."""
    codes = ("customer_code", "product_code", "pair_code")
    rows = features.month_set_features(coded.withColumn("months", history), keep=(*codes, year))
    bought = F.array_contains(year, F.col("order_month")).cast("int")
    return features.add_month_cycle(rows).withColumn("bought", bought).select(*_KEY, *FEATURES, "bought")


def forecast_backtest(spark: SparkSession, base_dir: str, test_year: int = TEST_YEAR) -> DataFrame:
    """Chance that each pair is bought in each month of a year that the model has never seen.

    The classifier learns from the year before: features from the orders before that year,
    labels from the year itself.  Then it is given the history before ``test_year``.  Both
    years use the id codes of the later history, which holds all ids of the earlier one, and
    both are worked out from one table of pairs.
    """
    histories = materialize(year_histories(Shop(spark, base_dir), test_year), spark, "year_histories")
    coded = encoding.fit_encoders(histories)[1]
    train = forecast_rows(coded.where(F.size("earlier") > 0), F.col("earlier"), "last")
    test = forecast_rows(coded, F.array_union("earlier", "last"), "later")
    columns = [*_KEY, "prev_month_purchase", "rolling_3month", "bought"]
    if train.isEmpty():
        # Nothing to learn from: the share of recent months is the best guess there is.
        return test.select(*columns, F.col("rolling_3month").alias("probability"))
    fitted = model.fit(train.withColumnRenamed("bought", LABEL), DEFAULT_PARAMS, MAX_BINS)
    scored = materialize(model.predict(fitted, test).select(*columns, "probability"), spark, "forecast")
    log.info(
        "ROC AUC in %s: model %s, recent months alone %s",
        test_year, auc(scored, "bought", "probability"), auc(scored, "bought", "rolling_3month"),
    )
    return scored

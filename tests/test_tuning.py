"""Tuning, serving the tuned model, ids as categories and the year-ahead forecast."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from basketcast.operators import category_rates, panel
from basketcast.operators.features import FEATURES
from basketcast.plans import forecast, training
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def folded(spark):
    """Made-up training rows: two features say something about the label, five are noise."""
    row = spark.range(3000).select(
        *[(F.rand(i) if i else F.rand(90) * 3).alias(c) for i, c in enumerate(FEATURES)], (F.col("id") % 3).cast("int").alias("fold")
    )
    bought = (F.col(FEATURES[0]) + F.col(FEATURES[1]) + F.rand(91) > 2.4).cast("int")
    return row.withColumn("has_purchased", bought).checkpoint()


def test_no_label_enters_its_own_rates(spark):
    rows = [(f"c{i % 4}", i % 3, i % 12, i % 2, i % 5) for i in range(60)] + [("alone", 1, 1, 1, 0), ("c0", 1, 1, 1, None)]
    schema = "customer_id string, product_id long, order_month int, has_purchased int, fold int"
    flipped = [(*r[:3], 1 - r[3] if r[4] == 2 else r[3], r[4]) for r in rows]
    rates = list(category_rates.CATEGORIES)
    both = [category_rates.with_category_rates(spark.createDataFrame(r, schema), 5) for r in (rows, flipped)]
    own = [sorted(map(str, df.where("fold = 2").select("customer_id", "product_id", "order_month", *rates).collect())) for df in both]
    assert own[0] == own[1]
    assert both[0].where("fold = 1").exceptAll(both[1].where("fold = 1")).count() > 0
    assert both[0].where("customer_id = 'alone'").first().customer_rate is None


def test_forecast_uses_nothing_from_the_test_year(spark, base, tmp_path):
    """Without the orders of the year to forecast, only ``bought`` changes."""
    shop = str(tmp_path / "shop")
    for name in ("customers", "products", "order_details"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{shop}/{name}.parquet")
    headers = spark.read.parquet(f"{base}/order_headers.parquet")
    # An order whose current version lies in that year or later keeps its number without a date.
    late = F.when(F.col("order_date") < "2024-01-01", F.col("order_date"))
    headers.withColumn("order_date", late).write.parquet(f"{shop}/order_headers.parquet")
    whole, cut = forecast.forecast_backtest(spark, base), forecast.forecast_backtest(spark, shop)
    assert whole.drop("bought").exceptAll(cut.drop("bought")).count() == 0 and whole.count() == cut.count() > 1000
    assert cut.agg(F.sum("bought")).first()[0] == 0
    probability, recent = (forecast.auc(whole, "bought", c) for c in ("probability", "rolling_3month"))
    assert probability >= recent - 0.1


def test_backtest_goes_through_the_order_lines_once(spark, base, monkeypatch):
    """Both years come from one table of pairs with the months of each period."""
    joins = []
    bought_months = panel.bought_months
    monkeypatch.setattr(panel, "bought_months", lambda *args: joins.append(args) or bought_months(*args))
    forecast.forecast_backtest(spark, base)
    assert len(joins) == 1

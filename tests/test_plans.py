"""Physical-plan properties the jobs are designed for."""

from __future__ import annotations

import contextlib
import glob
import io
import re

import pyarrow.parquet as pq

from basketcast.operators import category_rates, features, orders, panel, ranking
from basketcast.plans import features as feature_jobs
from basketcast.plans.common import ShopPlan
from tests.oracle import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_feature_table_has_no_product_window_or_shuffle(spark):
    plan = ShopPlan(spark, data_dir("odd"))
    text = plan_text(features.feature_table(plan.pair_months, plan.encoders))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Window" not in text and "Exchange hashpartitioning" not in text
    assert not any(node in text for node in PYTHON_NODES)


def test_feature_table_is_read_from_one_row_per_pair(spark):
    plan = ShopPlan(spark, data_dir("odd"))
    read = sum(pq.ParquetFile(path.removeprefix("file://")).metadata.num_rows for path in plan.feature_table.inputFiles())
    assert 0 < read == plan.pair_months.count() == plan.feature_table.count() / 12


def test_order_scan_reads_only_needed_columns(spark):
    plan = ShopPlan(spark, data_dir("odd"))
    text = plan_text(plan.purchase_months)
    assert "ship_address" not in text and "freight" not in text
    assert "PushedFilters: [IsNotNull(order_id)" in text


def test_ranking_sorts_ranges_and_has_no_window_over_rows(spark):
    df = spark.range(0, 3000).selectExpr("CAST(id * 7 % 3001 AS BIGINT) AS k")
    ranked = ranking.positions(df, ["k"], rows_per_range=500)
    places = ranking._in_ranges(df, ["k"], 500, None).groupBy(ranking.RANGE).count().collect()
    assert len(places) > 4 and max(r["count"] for r in places) < 1000
    assert "row_number" not in plan_text(ranked)


def test_pair_table_aggregates_on_the_whole_pair(spark):
    shop = ShopPlan(spark, data_dir("odd")).shop
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(panel.bought_months(orders.dated_orders(shop.order_headers), shop.order_details))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, product_id#\d+L?, ", text)


def test_one_pair_reads_a_small_part_of_the_published_history(spark, scratch):
    base, folder = data_dir("odd"), f"{scratch}/history"
    feature_jobs.publish_history(spark, base, folder, files=12)
    pairs = spark.read.parquet(folder).select("customer_id", "product_id").orderBy("product_id", "customer_id")
    customer, product = pairs.first()
    found = feature_jobs.history_slice(spark, base, customer, product, 12, folder)
    text = plan_text(found)
    assert f"EqualTo(customer_id,{customer})" in text and f"EqualTo(product_id,{product})" in text
    ranges = []
    for path in glob.glob(f"{folder}/*.parquet"):
        data = pq.ParquetFile(path)
        groups = [data.metadata.row_group(i).column(data.schema_arrow.names.index("customer_id")) for i in range(data.num_row_groups)]
        ranges += [(g.statistics.min, g.statistics.max) for g in groups]
    assert len(ranges) > 8 and sum(low <= customer <= high for low, high in ranges) <= 2
    want = feature_jobs.history_slice(spark, base, customer, product, 12)
    assert sorted(found.collect()) == sorted(want.collect()) and found.count() == 12
    assert feature_jobs.history_slice(spark, base, "nobody", product, 12, folder).count() == 0


def test_grid_is_labelled_without_joining_every_cell(spark, monkeypatch):
    """Customers and products may repeat or lack an id; each row keeps its own cells."""
    monkeypatch.setattr(panel, "PRODUCTS_PER_SHELF", 3)
    customers = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "customer_id string")
    products = spark.createDataFrame([(i,) for i in (*range(10), 4, None)], "product_id long")
    known = spark.createDataFrame([("a", 4, 2), ("a", 4, 7), ("b", 4, 1), ("b", 9, 12)], "customer_id string, product_id long, order_month int")
    pairs = panel.labelled_pairs(customers, products, known)
    bought = {("a", 4): [2, 7], ("b", 4): [1], ("b", 9): [12]}
    wanted = [(c.customer_id, p.product_id, bought.get((c.customer_id, p.product_id))) for c in customers.collect() for p in products.collect()]
    assert sorted(map(str, map(tuple, pairs.collect()))) == sorted(map(str, wanted))
    plan = plan_text(pairs)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_rows_of_a_frequent_id_can_be_divided_when_rates_are_joined(spark):
    """Spark divides a large group only if nothing is aggregated between shuffle and join."""
    rows = spark.range(20_000).selectExpr(
        "concat('c', id % 900) AS customer_id", "if(id % 10 < 8, 1, id % 300) AS product_id", "cast(id % 12 AS int) AS order_month",
        "cast(id % 2 AS int) AS has_purchased", "cast(id % 5 AS int) AS fold",
    )
    assert "Aggregate" not in plan_text(category_rates.with_category_rates(rows, 5))

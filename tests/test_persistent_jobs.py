"""Jobs that keep files or tables in a folder overwrite them or go on from them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketcast.plans import features, orders, training
from basketcast.sources import files
from basketcast.sources.tables import PANEL
from basketcast.streaming import order_months, sales_stream
from tests.oracle import data_dir


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def smaller_shop(spark, base: str, folder: str) -> str:
    for name in ("customers", "products", "order_headers", "order_details", "request_log"):
        table = spark.read.parquet(f"{base}/{name}.parquet")
        table = table.where("order_id % 3 = 0") if name.startswith("order") else table
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [features.feature_table, features.csv_history_roundtrip, training.prepare_training_data])
def test_exports_overwrite_their_folder(spark, base, scratch, job):
    small = smaller_shop(spark, base, os.path.join(scratch, "shop"))
    folder = os.path.join(scratch, "out")
    job(spark, base, folder).count()
    job(spark, small, folder).count()
    fresh = os.path.join(scratch, "fresh")
    job(spark, small, fresh).count()
    inside = "history" if job is training.prepare_training_data else ""
    again, wanted = (spark.read.option("header", True).csv(os.path.join(f, inside)) for f in (folder, fresh))
    assert rows(again) == rows(wanted) != []


def test_upsert_continues_its_table(spark, base, scratch):
    small = smaller_shop(spark, base, os.path.join(scratch, "shop"))
    folder = os.path.join(scratch, "orders")
    assert orders.order_upsert(spark, small, folder).count() < orders.order_upsert(spark, base, folder).count()
    merged = rows(orders.order_upsert(spark, small, folder))
    assert merged == rows(orders.order_upsert(spark, base)) == rows(orders.order_upsert(spark, base, folder))


@pytest.mark.parametrize(
    "job, written",
    [
        (order_months.order_stream_purchase_months, "purchase_months"),
        (sales_stream.sales_summary_stream, "summary/_log"),
    ],
)
def test_streams_go_on_from_their_folder(spark, base, scratch, job, written):
    folder = os.path.join(scratch, "stream")
    first = rows(job(spark, base, folder))
    files_before = sorted(os.listdir(os.path.join(folder, written)))
    assert rows(job(spark, base, folder)) == first != []
    assert sorted(os.listdir(os.path.join(folder, written))) == files_before


def test_history_keeps_line_breaks_and_marks(spark, scratch):
    ids = ["two\nlines", "a\r\nb", "100%", "%0A", "%250D", ' "quoted", \\ ', "", "plain"]
    table = spark.createDataFrame([(i, 1, 1, 0) for i in ids], PANEL)
    files.write_history_csv(table, os.path.join(scratch, "history"))
    back = files.read_history_csv(spark, os.path.join(scratch, "history"))
    assert back.schema == table.schema and rows(back) == rows(table)
    text = spark.read.text(os.path.join(scratch, "history")).where(~F.col("value").startswith("customer_id"))
    assert text.count() == len(ids)


def test_exports_take_a_small_part_of_their_text(spark, scratch):
    table = spark.range(40_000).selectExpr(
        "concat('customer ', id div 12) AS customer_id", "id div 12 AS product_id", "cast(id % 12 + 1 AS int) AS order_month", "cast(id % 5 = 0 AS int) AS has_purchased"
    )
    folder = os.path.join(scratch, "history")
    files.write_history_csv(table, folder)
    text = spark.read.text(folder).agg(F.sum(F.length("value") + 1)).first()[0]
    written = sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.startswith("part-"))
    assert 0 < written < text / 4
    assert rows(files.read_history_csv(spark, folder)) == rows(table)

"""Streaming jobs stopped and restarted from their checkpoints lose and double nothing.

Each test lands part of the rows as files, runs the stream until it has consumed
them, lands the rest (including repeats, redeliveries and corrections), and runs the
stream again on the same checkpoint; the result must equal the batch job on all rows.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketcast.operators import orders, sales
from basketcast.plans.training import published
from basketcast.sources.snapshots import SnapshotTable
from basketcast.sources.tables import ORDER_DETAILS, ORDER_HEADERS, Shop
from basketcast.streaming import order_months, sales_stream
from basketcast.streaming.common import read_stream
from tests.oracle import data_dir


def land(table, folder: str, name: str) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def test_sales_summary_survives_restart(spark, scratch):
    base = data_dir("sf0.001")
    lines = pq.read_table(os.path.join(base, "order_details.parquet"))
    n = lines.num_rows
    landing = os.path.join(scratch, "lines")
    land(lines.slice(0, n // 2), landing, "part-0.parquet")
    output = SnapshotTable(spark, os.path.join(scratch, "summary"), sales_stream.SUMMARY_SCHEMA)
    checkpoint = os.path.join(scratch, "checkpoint")
    products = Shop(spark, base).products

    def run():
        stream = read_stream(spark, landing, ORDER_DETAILS, max_files_per_trigger=1)
        sales_stream.start_summary(stream, products, output, checkpoint)

    run()
    land(lines.slice(n // 2), landing, "part-1.parquet")
    land(lines.slice(0, 50), landing, "part-2.parquet")  # copies of lines already counted
    run()
    got = output.read().collect()
    want = sales.sales_summary(sales.distinct_lines(Shop(spark, base).order_details), products).collect()
    assert got == want


def test_purchase_months_follow_corrections_and_early_lines(spark, scratch):
    base = data_dir("odd")
    headers = pq.read_table(os.path.join(base, "order_headers.parquet"))
    lines = pq.read_table(os.path.join(base, "order_details.parquet"))
    h_dir, l_dir = os.path.join(scratch, "headers"), os.path.join(scratch, "lines")
    half_h, half_l = headers.num_rows // 2, lines.num_rows // 2
    # lines arrive ahead of their headers: most lines land in the first round
    land(headers.slice(0, half_h), h_dir, "part-0.parquet")
    land(lines.slice(0, half_l + half_l // 2), l_dir, "part-0.parquet")
    state = order_months.OrderMonthState(spark, os.path.join(scratch, "state"))
    checkpoint = os.path.join(scratch, "checkpoint")

    def run():
        h = read_stream(spark, h_dir, ORDER_HEADERS)
        ln = read_stream(spark, l_dir, ORDER_DETAILS)
        order_months.start_order_months(h, ln, state, checkpoint)

    run()
    land(headers.slice(half_h), h_dir, "part-1.parquet")
    land(lines.slice(half_l + half_l // 2), l_dir, "part-1.parquet")
    land(headers.slice(0, 100), h_dir, "part-2.parquet")  # old versions delivered again
    run()
    shop = Shop(spark, base)
    want = orders.purchase_months(shop.order_headers, shop.order_details)
    got = state.read_months()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_batch_writes_only_the_months_it_changes(spark, scratch):
    state = order_months.OrderMonthState(spark, os.path.join(scratch, "state"))

    def merge(number, headers=(), lines=()):
        versions = [(i, c, dt.date(2024, m, 1) if m else None, dt.datetime(2024, 1, day)) for i, c, m, day in headers]
        batch = order_months.arrivals(
            spark.createDataFrame(versions, order_months.ORDER_STATE), spark.createDataFrame(list(lines), order_months.LINE_KEYS)
        )
        state.merge(batch, number)
        written = state.changes.read().where(F.col("batch") == number).drop("batch").collect()
        return {tuple(r) for r in written}, {tuple(r) for r in state.read_months().collect()}

    first = {("A", 7, 1), ("A", 8, 1), (None, 7, 2)}
    changes, months = merge(0, [(1, "A", 1, 1), (2, "A", 1, 1), (3, None, 2, 1)], [(1, 7), (2, 7), (1, 8), (1, 8), (3, 7), (4, 9), (None, 7)])
    assert changes == {("A", 7, 1, 2), ("A", 8, 1, 1), (None, 7, 2, 1)} and months == first
    # Delivered again.
    assert merge(1, [(1, "A", 1, 1)], [(1, 7)]) == (set(), first)
    # Order 1 moves to March; January keeps the support of order 2 for product 7 only.
    moved = {("A", 7, 1), ("A", 7, 3), ("A", 8, 3), (None, 7, 2)}
    changed = {("A", 7, 1, -1), ("A", 8, 1, -1), ("A", 7, 3, 1), ("A", 8, 3, 1)}
    assert merge(2, [(1, "A", 3, 2)]) == (changed, moved)
    assert merge(2, [(1, "A", 3, 2)]) == (changed, moved)  # replayed after a failure
    assert merge(3, [(1, "B", 9, 1)]) == (set(), moved)  # older than the current version
    # The header of an early line arrives, and order 2 loses its date.
    assert merge(4, [(4, "C", 4, 1), (2, "A", None, 3)])[1] == (moved | {("C", 9, 4)}) - {("A", 7, 1)}
    assert merge(5) == (set(), (moved | {("C", 9, 4)}) - {("A", 7, 1)})


@pytest.fixture(scope="module")
def small_model(spark):
    return published(spark, data_dir("sf0.001"))


def test_snapshot_replay_is_idempotent(spark, scratch):
    table = SnapshotTable(spark, os.path.join(scratch, "orders"), ORDER_HEADERS)
    base = data_dir("odd")
    extract = Shop(spark, base).order_headers
    first = orders.upsert_orders(table.read(before=0), extract)
    table.commit(first, number=0)
    table.commit(orders.upsert_orders(table.read(before=0), extract), number=0)
    table.commit(orders.upsert_orders(table.read(before=1), extract), number=1)
    got = table.read()
    want = orders.current_orders(extract)
    assert got.count() == want.count() == want.select("order_id").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_upsert_independent_of_batching(spark):
    base = data_dir("odd")
    extract = Shop(spark, base).order_headers
    late_first = extract.where(F.col("entered_at") >= F.lit(dt.datetime(2024, 1, 1)))
    early_later = extract.where(F.col("entered_at") < F.lit(dt.datetime(2024, 1, 1)))
    empty = spark.createDataFrame([], ORDER_HEADERS)
    merged = orders.upsert_orders(orders.upsert_orders(empty, late_first), early_later)
    merged = orders.upsert_orders(merged, extract)
    want = orders.current_orders(extract)
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0

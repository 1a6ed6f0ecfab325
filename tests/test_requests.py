"""Request parsing and date rules on crafted inputs (all bodies are made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketcast.functions.columns import month_of_date_text

BODIES = [
    (1, '{"customer_id": "ABCDE", "product_id": 7, "order_month": 3}', ("ABCDE", 7, 3, None)),
    (2, '{"order_month": "4", "customer_id": " abc ", "product_id": "+12", "extra": [1]}', (" abc ", 12, 4, None)),
    (3, '{"customer_id": 12345, "product_id": 7, "order_month": 3}', (None, None, None, "customer_id")),
    (4, '{"customer_id": "X", "product_id": 7.5, "order_month": 3}', (None, None, None, "product_id")),
    (5, '{"customer_id": "X", "product_id": 7.0, "order_month": true}', (None, None, None, "order_month")),
    (6, '{"customer_id": "X", "product_id": 7}', (None, None, None, "order_month")),
    (7, '{"customer_id": "X", "product_id": 7, "order_month": 2147483648}', (None, None, None, "order_month")),
    (8, '{"customer_id": "X", "product_id": 99999999999999999999, "order_month": 1}', (None, None, None, "product_id")),
    (9, '["X", 7, 3]', (None, None, None, "malformed")),
    (10, '{"customer_id": "X", "product_id": 7, "order_m', (None, None, None, "malformed")),
    (11, '{\n "customer_id": "T\\u00dcV",\n "product_id": 1e1,\n "order_month": -1\n}', ("TÜV", 10, -1, None)),
    (12, '{"customer_id": null, "product_id": 7, "order_month": 1}', (None, None, None, "customer_id")),
    (13, '{"customer_id": "X", "product_id": "7.0", "order_month": 1}', (None, None, None, "product_id")),
    (14, '{"customer_id": "X", "product_id": 7, "order_month": 1} and more', (None, None, None, "malformed")),
    (15, '{"customer_id": "X", "product_id": 7, "order_month": 1}}', (None, None, None, "malformed")),
    (16, '{"customer_id": "X", "product_id": 7, "order_month": 1}{"a": 1}', (None, None, None, "malformed")),
    (17, '{"customer_id": "X", "product_id": 7, "product_id": 8, "order_month": 1}', ("X", 8, 1, None)),
    (18, '{"customer_id": "X", "product_id": "12\\n", "order_month": 1}', (None, None, None, "product_id")),
    (19, '{"customer_id": "X", "product_id": 3.0000000000000000001, "order_month": 1}', (None, None, None, "product_id")),
    (20, '{"customer_id": "X", "product_id": 3.000, "order_month": 1}', ("X", 3, 1, None)),
]


def test_month_of_date_text(spark):
    cases = {
        "2025-03-04": 3,
        "2025-11-14T10:30:00": 11,
        "2025-02-30": None,
        "2025-13-01": None,
        " 2025-02-03": None,
        "2025-02-03 ": None,
        "": None,
        "next tuesday": None,
        "2025-02-03T25:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.m for r in df.select("t", month_of_date_text(F.col("t")).alias("m")).collect()}
    assert got == cases


def test_csv_history_keeps_text_exactly(spark, scratch):
    from basketcast.sources import files

    # made-up ids with padding, quotes, commas, non-ASCII letters and an empty text
    ids = [" abc ", 'q"uote', "a,b", "ÄÖÜ", "", None]
    rows = [(c, i, (i % 12) + 1, i % 2) for i, c in enumerate(ids)]
    panel = spark.createDataFrame(rows, "customer_id string, product_id bigint, order_month int, has_purchased int")
    files.write_history_csv(panel, scratch + "/history")
    back = files.read_history_csv(spark, scratch + "/history")
    assert sorted(back.collect(), key=str) == sorted(panel.collect(), key=str)

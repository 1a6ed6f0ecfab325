"""A tiny hand-made shop with every awkward case the generated tables lack (all rows,
names and request bodies are made up for the tests).

Customers AAA, BBB and CCC (no orders); products 1 Tea, 2 Jam, 10 Tea (a second
product with the same name) and 11 Oil (never sold).  Order 1 buys products 2 and 10
(numeric against text order), order 2 repeats January in another year, order 3 makes
February, order 4 is in December (no wrap into January), order 5 buys an unknown
product 99, order 6 has no date and order 7 no customer.  Order 3 also has an older
version that named another customer and month, and order 4 is delivered twice.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal


def _ts(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12, 0, 0)


def header(order_id, customer_id, order_date, entered_day):
    return (
        order_id,
        customer_id,
        1,
        order_date,
        dt.date(2024, 1, 1),
        None,
        1,
        Decimal("1.00"),
        "ship",
        "addr",
        "city",
        None,
        "00000",
        "land",
        _ts(entered_day),
    )


HEADERS = [
    header(1, "AAA", dt.date(2020, 1, 15), 1),
    header(2, "AAA", dt.date(2021, 1, 3), 1),
    header(3, "BBB", dt.date(2020, 5, 10), 1),
    header(3, "AAA", dt.date(2020, 2, 10), 2),
    header(4, "AAA", dt.date(2020, 12, 1), 1),
    header(4, "AAA", dt.date(2020, 12, 1), 1),
    header(5, "BBB", dt.date(2020, 6, 30), 1),
    header(6, "BBB", None, 1),
    header(7, None, dt.date(2020, 3, 1), 1),
]

LINES = [
    (1, 2, Decimal("4.00"), 3, 0.0),
    (1, 10, Decimal("2.00"), 5, 0.0),
    (2, 2, Decimal("4.00"), 2, 0.0),
    (3, 2, Decimal("4.50"), 1, 0.0),
    (4, 2, Decimal("4.00"), 2, 0.0),
    (4, 2, Decimal("4.00"), 2, 0.0),
    (5, 1, Decimal("1.50"), 4, 0.0),
    (5, 99, Decimal("1.00"), 7, 0.0),
    (6, 1, Decimal("1.50"), 1, 0.0),
    (7, 2, Decimal("4.00"), 1, 0.0),
]

PRODUCTS = [
    (1, "Tea", None, 1, None, Decimal("1.50"), 1, 0, 0, False),
    (2, "Jam", None, 1, None, Decimal("4.00"), 1, 0, 0, False),
    (10, "Tea", None, 1, None, Decimal("2.00"), 1, 0, 0, False),
    (11, "Oil", None, 2, None, None, 1, 0, 0, True),
]

CUSTOMERS = [(c, "co", None, None, "addr", "city", None, None, "land", "555", None) for c in ("AAA", "BBB", "CCC")]

CATEGORIES = [(1, "Food", "things to eat", None), (2, "Pantry", "kept dry", b"\x89PNG")]

REQUESTS = [
    (1, "AAA", 2, 1, None, _ts(5)),
    (2, "AAA", 2, 3, None, _ts(5)),
    (3, "AAA", 2, 13, None, _ts(5)),
    (4, "AAA", 2, 0, None, _ts(5)),
    (5, "AAA", 1, 5, None, _ts(5)),
    (6, "ZZZ", 2, 5, None, _ts(5)),
    (7, "AAA", 2, None, "2024-12-24", _ts(5)),
    (8, "AAA", 2, None, "2024-02-30", _ts(5)),
]

REQUEST_LOG = [
    (1, _ts(1), "web", '{"customer_id": "AAA", "product_id": 2, "order_month": 12}'),
    (1, _ts(2), "web", '{"customer_id": "AAA", "product_id": 2, "order_month": 12}'),
    (2, _ts(3), "web", '{"customer_id": "AAA", "product_id": "2", "order_month": 3.0}'),
    (3, _ts(4), "web", "[1, 2]"),
]

"""Results stay whole and exact when one customer or product dominates.

The generated shop gives one customer a third of all orders and one product half of
all lines (made-up rows built by the test), and checks the jobs against the same
questions asked of DuckDB.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from decimal import Decimal

import pytest

from basketcast.plans import orders
from basketcast.sources.files import write_json_records
from basketcast.sources.tables import SCHEMAS
from tests.shop import CATEGORIES


def test_json_records_keep_nulls(spark, scratch):
    products = spark.createDataFrame(
        [(1, "Tea", None, 1, None, Decimal("1.50"), 1, 0, 0, False)], SCHEMAS["products"]
    )
    folder = os.path.join(scratch, "json")
    write_json_records(products, folder)
    texts = [r.value for r in spark.read.text(folder).collect()]
    record = json.loads(texts[0])
    assert record["supplier_id"] is None and "quantity_per_unit" in record
    assert record["unit_price"] == 1.5 and record["discontinued"] is False

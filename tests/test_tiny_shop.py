"""Hand-worked expectations on the tiny shop of tests/shop.py."""

from __future__ import annotations

import pytest
from basketcast.plans import orders


def rows(df, *cols):
    def key(t):
        return tuple((v is None, 0 if v is None else v) for v in t)

    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=key)


def test_dense_then_filter_equals_pair_first(spark):
    from basketcast.operators import panel as panel_ops
    from basketcast.plans.common import ShopPlan
    from tests.oracle import data_dir

    plan = ShopPlan(spark, data_dir("odd"))
    dense = panel_ops.dense_panel(plan.shop.customers, plan.shop.products, plan.known_purchases).drop("month_label")
    filtered = panel_ops.active_from_dense(dense)
    pair_first = plan.active_panel
    assert filtered.count() == pair_first.count()
    assert filtered.exceptAll(pair_first).count() == 0

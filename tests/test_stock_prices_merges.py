"""Stock allocation, break-even prices and merged customers. Names and contacts are made up for the tests."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from builders import T0
from results import data_dir
from partsledger.operators import costing
from partsledger.operators.intake import intake, stock_allocation
from partsledger.sources.erp import load_tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stock_goes_to_the_oldest_orders_first(spark, scale):
    t = load_tables(spark, data_dir(scale))
    run = intake(t.order_feed, t)
    dates = {r.orderId: r.date_order for r in run.headers.collect()}
    created = {r.orderId for r in run.created.collect()}
    stock = defaultdict(int, {r.product_id: max(0, r.free // 1) for r in costing.free_stock(t.stock_quant).collect()
                              if r.free is not None})
    lines = [r for r in run.lines.collect() if r.orderId in created]
    want, short = {}, set()
    for r in sorted(lines, key=lambda r: (dates[r.orderId] is None, dates[r.orderId] or T0, r.orderId, r.item_index)):
        asked = max(0, r.units or 0)
        given = min(asked, int(stock[r.product_id]))
        stock[r.product_id] -= given
        want[r.orderId, r.item_index] = (r.units, given, asked - given)
        short |= {r.orderId} if asked > given else set()
    got = stock_allocation(run, t.stock_quant).collect()
    assert len(got) == len(lines) > 0
    assert {(r.orderId, r.item_index): (r.units, r.allocated, r.missing) for r in got} == want
    assert all(r.complete == (r.orderId not in short) for r in got)

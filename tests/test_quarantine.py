"""Bad orders are rejected with reasons while the others proceed. Orders and numbers are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from builders import D, T0, snapshot
from partsledger.operators import margin
from partsledger.operators.quarantine import quarantine_orders, too_wide

TEMPLATE = dict(id=1, default_code="ACM-12", name="a", active=True, type="product", product_variant_ids=[11],
                standard_price=D(20), free_to_use=D(0), purchased_product_qty=D(0), weight_uom_name="lb", write_date=T0)


def test_one_bad_row_withholds_its_order(spark):
    rows = spark.createDataFrame([(1, "3"), (1, "x"), (2, "4"), (3, "99999999999"), (3, None), (3, "x")],
                                 "order_id long, cell string")
    wide = F.col("cell").try_cast("decimal(38,0)")
    good, rejected = quarantine_orders(rows, {"not a number": F.col("cell").isNotNull() & wide.isNull(),
                                              "value out of range": too_wide(wide, "int"), "never": F.col("cell") == "?"})
    assert [tuple(r) for r in good.collect()] == [(2, "4")]
    assert {r.order_id: r.reasons for r in rejected.collect()} == {
        1: ["not a number"], 3: ["not a number", "value out of range"]}


def _order(order_id, marketplace, *lines):
    order = dict(id=order_id, name=f"S{order_id}", partner_id=1, state="done", date_order=T0, validity_date=T0,
                 write_date=T0, x_marketplace_name=marketplace)
    return order, [dict(dict(id=10 * order_id + n, order_id=order_id, order_partner_id=1, product_id=11, name="part",
                             is_delivery=False, price_unit=D(50), price_total=D(50), product_uom_qty=D(1),
                             customer_lead=0, create_date=T0), **line) for n, line in enumerate(lines)]


def test_canadian_fee_needs_the_first_line_to_have_a_case_quantity(spark):
    plain, fee = dict(x_order_sku=None), dict(x_order_sku="PS4-ACM-12-Q2-WH")
    orders = [_order(1, "Amazon CA FBA", fee, plain), _order(2, "Amazon CA FBA", plain, fee)]
    listing = dict(id=1, channel="amazon", x_name=fee["x_order_sku"], x_fee=D(15), x_fee_fba=D(8), create_date=T0)
    t = snapshot(spark, product_template=[TEMPLATE], sale_order=[o for o, _ in orders], x_marketplace_sku=[listing],
                 sale_order_line=[line for _, lines in orders for line in lines])
    assert {r.order_id: r.margin for r in margin.warehouse_margin(t).collect()} == {1: D("41.97")}
    assert [tuple(r) for r in margin.margin_quarantine(t).collect()] == [(2, "warehouse", ["no case quantity"])]

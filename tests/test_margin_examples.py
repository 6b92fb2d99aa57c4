"""Worked margin and stock-cost examples on hand-built snapshots.

Each order has one goods line of price_total 100 and quantity 2 whose unit
cost is 20, unless a case says otherwise."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import D, T0, snapshot
from partsledger.operators import costing, margin

GOODS_TMPL, GOODS_VARIANT = 1, 11
SHIP_TMPL, SHIP_VARIANT = 9, 99


def _goods(line_id, order_id, sku, **extra):
    row = dict(id=line_id, order_id=order_id, order_partner_id=1, product_id=GOODS_VARIANT, name="[ACM-1] part",
               is_delivery=False, price_unit=D(50), price_total=D(100), product_uom_qty=D(2), route_id=3,
               x_order_sku=sku, customer_lead=0, create_date=T0)
    row.update(extra)
    return row


def _delivery(line_id, order_id, price, name="UPS Ground"):
    return dict(id=line_id, order_id=order_id, order_partner_id=1, product_id=SHIP_VARIANT, name=name,
                is_delivery=True, price_unit=D(price), price_total=D(price), product_uom_qty=D(1), route_id=3,
                customer_lead=0, create_date=T0)


def _order(order_id, marketplace, paid=None):
    return dict(id=order_id, name=f"S{order_id}", partner_id=1, state="done", date_order=T0,
                x_marketplace_name=marketplace, x_customer_delivery_paid=None if paid is None else D(paid),
                validity_date=T0, write_date=T0)


def _listing(lid, channel, sku, fee=None, fba=None):
    return dict(id=lid, channel=channel, x_name=sku, x_fee=None if fee is None else D(fee),
                x_fee_fba=None if fba is None else D(fba), create_date=T0)


@pytest.fixture(scope="module")
def tables(spark):
    orders = [_order(1, "Amazon US", 5), _order(2, "Amazon US"), _order(3, "Amazon US"), _order(4, "Walmart US"),
              _order(5, "Ebay US"), _order(6, "Amazon US FBA"), _order(7, "Amazon FBA US"),
              _order(8, "Amazon CA FBA"), _order(9, "Shopify US"), _order(10, "Shopify US"),
              _order(11, "Shopify US"), _order(12, "Ebay US"), _order(13, "Amazon US")]
    orders[12]["x_marginality"] = "12.00 without delivery"
    lines = [
        _goods(101, 1, "PS4-ACM-1-WH"), _delivery(102, 1, 8),
        _goods(201, 2, "PS4-ACM-2-WH"),
        _goods(301, 3, "PS4-ACM-3-WH"),
        _goods(401, 4, "PS4-ACM-4-WH"),
        _goods(501, 5, "PS4-ACM-5-WH"), _delivery(502, 5, 0, "UPS (Estimated Cost: $ 8.25 )"),
        _goods(601, 6, "PS4-ACM-6-Q2-WH"),
        _goods(701, 7, "PS4-ACM-7-Q2-WH"),
        _goods(801, 8, "PS4-ACM-8-WH"),
        _goods(901, 9, "PS4-ACM-9-WH"),
        _goods(1001, 10, "PS4-ACM-10-WH", route_id=6, x_unit_cost_stock=D(20)),
        _goods(1101, 11, "PS4-ACM-11-WH", route_id=6),
        _goods(1201, 12, "PS4-ACM-12-WH"),
        _goods(1301, 13, "PS4-ACM-13-WH"),
    ]
    listings = [_listing(1, "amazon", "PS4-ACM-1-WH", 12), _listing(3, "amazon", "PS4-ACM-3-WH", 0),
                _listing(4, "walmart", "PS4-ACM-4-WH", 0), _listing(6, "amazon", "PS4-ACM-6-Q2-WH", 15, 3),
                _listing(7, "amazon", "PS4-ACM-7-Q2-WH", 15, 3), _listing(8, "amazon", "PS4-ACM-8-WH", 15, 4),
                # A later duplicate listing of the same SKU must not win or multiply the line.
                _listing(9, "amazon", "PS4-ACM-1-WH", 50)]
    templates = [dict(id=GOODS_TMPL, default_code="ACM-1", name="part", active=True, type="product",
                      standard_price=D(20), free_to_use=D(0), product_variant_ids=[GOODS_VARIANT],
                      purchased_product_qty=D(0), weight_uom_name="lb", write_date=T0),
                 dict(id=SHIP_TMPL, name="delivery", active=True, type="service", standard_price=D(0),
                      free_to_use=D(0), product_variant_ids=[SHIP_VARIANT], purchased_product_qty=D(0),
                      weight_uom_name="lb", write_date=T0)]
    purchases = [dict(id=1, order_id=1, product_id=GOODS_VARIANT, price_unit=D(20), product_uom_qty=D(5),
                      qty_received=D(5), state="done", write_date=T0 - dt.timedelta(days=3), date_planned=T0)]
    return snapshot(spark, sale_order=orders, sale_order_line=lines, x_marketplace_sku=listings,
                    product_template=templates, purchase_order_line=purchases)


def _by_order(df):
    return {r["order_id"]: r for r in df.collect()}


def test_warehouse_examples(tables):
    got = _by_order(margin.warehouse_margin(tables))
    expected = {1: ("45.00", None, 45 / 105), 2: ("45.00", "without delivery", 0.45),
                3: ("60.00", "without delivery", 0.60), 4: ("45.00", "without delivery", 0.45),
                5: ("39.45", None, 0.3945), 6: ("42.00", None, 0.42), 7: ("45.00", "not found FBA Fee", 0.45),
                8: ("38.94", None, 0.3894), 9: ("60.00", "without delivery", 0.60)}
    for order_id, (m, note, ratio) in expected.items():
        row = got[order_id]
        assert str(row["margin"]) == m, order_id
        assert row["note"] == note, order_id
        assert row["ratio"] == pytest.approx(ratio), order_id
    # Dropship orders and orders that already have a margin are not warehouse orders.
    assert not {10, 11, 13} & set(got)


def test_dropship_examples_and_quarantine(tables):
    got = _by_order(margin.dropship_margin(tables))
    assert set(got) == {10}
    assert str(got[10]["margin"]) == "59.20" and got[10]["note"] is None
    assert got[10]["ratio"] == pytest.approx(0.592)
    held = {(r["order_id"], r["job"]): r["reasons"] for r in margin.margin_quarantine(tables).collect()}
    assert held == {(11, "dropship"): ["no line cost"]}


def test_historical_example(tables):
    got = _by_order(margin.historical_margin(tables))
    assert str(got[12]["margin"]) == "60.00" and got[12]["note"] == "not found FBA Fee"
    assert 13 not in got


def test_line_lookups_never_multiply_lines(tables):
    # 15 lines, of which one belongs to an order that already has a margin.
    assert margin.line_commission(tables, "warehouse").count() == 14
    keep = {r["line_id"]: r["keep"] for r in margin.line_commission(tables, "warehouse").collect()}
    assert keep[101] == D("0.880000") and keep[102] == D("1.000000")


RECEIPTS = [(1, 4, 12, 1), (2, 5, 10, 2), (3, 10, 8, 3)]  # (move id, quantity, price, days ago)


def _cost_tables(spark, free, open_price=None):
    moves = [dict(id=mid, product_id=GOODS_VARIANT, product_uom_qty=D(q), price_unit=D(p),
                  date=T0 - dt.timedelta(days=ago), state="done", reference=f"WH/IN/{mid:05d}", origin=f"P{mid:05d}",
                  location_id=8, location_dest_id=12) for mid, q, p, ago in RECEIPTS]
    # Moves that must be ignored: an outgoing move, a cancelled receipt and a zero-priced receipt.
    moves += [dict(id=7, product_id=GOODS_VARIANT, product_uom_qty=D(50), price_unit=D(99), date=T0, state="done",
                   reference="WH/OUT/00007", origin="S00001", location_id=12, location_dest_id=9),
              dict(id=8, product_id=GOODS_VARIANT, product_uom_qty=D(50), price_unit=D(99), date=T0,
                   state="cancel", reference="WH/IN/00008", origin="P00008", location_id=8, location_dest_id=12),
              dict(id=9, product_id=GOODS_VARIANT, product_uom_qty=D(50), price_unit=D(0), date=T0, state="done",
                   reference="WH/IN/00009", origin="P00009", location_id=8, location_dest_id=12)]
    purchases = []
    if open_price is not None:
        purchases = [dict(id=1, order_id=1, product_id=GOODS_VARIANT, price_unit=D(open_price),
                          product_uom_qty=D(5), qty_received=D(0), state="purchase", write_date=T0,
                          date_planned=T0)]
    templates = [dict(id=GOODS_TMPL, name="part", active=True, type="product", standard_price=D(7),
                      free_to_use=D(free), product_variant_ids=[GOODS_VARIANT], purchased_product_qty=D(0),
                      weight_uom_name="lb", write_date=T0)]
    return snapshot(spark, stock_move=moves, purchase_order_line=purchases, product_template=templates)


@pytest.mark.parametrize("free, open_price, cost, source", [
    (3, None, "12.0000", "receipts"), (9, None, "10.8900", "receipts"), (10, None, "10.6000", "receipts"),
    (25, None, "8.8000", "receipts"), (4.5, None, "11.4400", "receipts"), (0, 9.5, "9.5000", "open_purchase"),
    (0, None, "7.0000", "standard")])
def test_stock_unit_cost_examples(spark, free, open_price, cost, source):
    t = _cost_tables(spark, free, open_price)
    row = costing.stock_unit_cost(t.product_template, t.stock_move, t.purchase_order_line).collect()[0]
    assert str(row["unit_cost"]) == cost and row["source"] == source


def test_stock_layers_example_and_conservation(spark):
    t = _cost_tables(spark, 9)
    layers = {r["move_id"]: r["taken"] for r in costing.stock_layers(t.product_template, t.stock_move).collect()}
    assert layers == {1: D("4.000"), 2: D("5.000")}
    for free in (1, 4, 9, 19, 30):
        t = _cost_tables(spark, free)
        taken = sum(r["taken"] for r in costing.stock_layers(t.product_template, t.stock_move).collect())
        # Whole-number stock is covered by receipts up to their total; the rest is the remainder.
        assert taken == min(free, 19)

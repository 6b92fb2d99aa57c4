"""Worked shipping examples on a hand-built snapshot. Names and addresses are
made up for the tests."""

from __future__ import annotations

import os

import pytest

from builders import D, T0, snapshot
from partsledger.operators import shipping

STATES = [dict(id=1, name="Ohio", code="OH", country_id=233), dict(id=2, name="Texas", code="TX", country_id=233)]


def _tmpl(tid, variant, weight, chemical=False, size=(None, None, None)):
    return dict(id=tid, name=f"p{tid}", active=True, type="product", product_variant_ids=[variant],
                weight=None if weight is None else D(weight), x_chemical=chemical, x_length=size[0],
                x_width=size[1], x_height=size[2], purchased_product_qty=D(0), weight_uom_name="lb",
                write_date=T0)


def _line(lid, order_id, variant, qty, total, delivery=False):
    return dict(id=lid, order_id=order_id, order_partner_id=1, product_id=variant, name="x", is_delivery=delivery,
                price_unit=D(total), price_total=D(total), product_uom_qty=D(qty), customer_lead=0, create_date=T0)


def _order(oid, level, partner, paid=None):
    return dict(id=oid, name=f"S{oid}", partner_id=partner, state="sale", date_order=T0, x_shipping_method=level,
                x_customer_delivery_paid=None if paid is None else D(paid), validity_date=T0, write_date=T0)


def _quote(qid, order_id, name, price, half=None):
    return dict(id=qid, sale_id=order_id, delivery_name=name, delivery_price=D(price),
                half_price=None if half is None else D(half), create_date=T0)


@pytest.fixture(scope="module")
def tables(spark):
    templates = [_tmpl(1, 11, "0.9375"), _tmpl(2, 21, "0.5"), _tmpl(3, 31, "1.5", size=(D(10), D(4), D(2))),
                 _tmpl(4, 41, "2", size=(D(6), D(9), None)), _tmpl(5, 51, "3", chemical=True)]
    partners = [dict(id=1, name="A", street="1 Main St", state_id=2, country_id=233, zip="75001", active=True,
                     is_company=False, customer_rank=1, supplier_rank=0, lang="en_US", type="contact", create_date=T0),
                dict(id=2, name="B", street="PO BOX 9", state_id=1, country_id=233, zip="43001", active=True,
                     is_company=False, customer_rank=1, supplier_rank=0, lang="en_US", type="contact", create_date=T0)]
    orders = [_order(1, "Standard", 1), _order(2, "SecondDay", 2), _order(3, "Standard", 1, paid=5),
              _order(4, "Standard", 1), _order(5, "Expedited", 1), _order(6, "Standard", 2)]
    lines = [_line(101, 1, 11, 1, 200),                       # heavy (15 oz), street, total 200
             _line(201, 2, 21, 1, 250),                       # second-day zone (Ohio), total 250
             _line(301, 3, 31, 3, 50), _line(302, 3, 41, 1, 50),  # half-parcel example
             _line(401, 4, 31, 3, 50), _line(402, 4, 41, 1, 50),
             _line(501, 5, 51, 1, 80),                        # expedited out of zone, chemical
             _line(601, 6, 21, 1, 20)]                        # light, PO box
    quotes = [_quote(1, 3, "Amazon UPS Ground", 105), _quote(2, 4, "Amazon UPS Ground", 30, "14.99"),
              _quote(3, 4, "Amazon USPS Priority Mail", 31, "15.00"), _quote(4, 1, "Amazon UPS Ground", 0)]
    return snapshot(spark, product_template=templates, res_partner=partners, res_country_state=STATES,
                    sale_order=orders, sale_order_line=lines, delivery_prices=quotes)


def _cands(tables):
    out = {}
    for r in shipping.shipping_candidates(tables).collect():
        out.setdefault(r["order_id"], []).append((r["rank"], r["delivery_name"]))
    return {k: [n for _, n in sorted(v)] for k, v in out.items()}


def test_candidates(tables):
    c = _cands(tables)
    assert c[1] == ["Amazon UPS Ground Signature Required", "Amazon USPS Priority Mail Signature Required"]
    assert c[2] == ["Amazon UPS Ground"]
    assert c[5] == ["Amazon Fedex 2nd Day"]
    assert c[6] == ["Amazon USPS First Class Mail"]


def test_half_parcel_example(tables):
    h = {r["order_id"]: r for r in shipping.half_parcel(tables).collect()}
    r = h[3]
    assert r["can_halve"] and (r["length"], r["width"], r["height"], r["weight"]) == (D(10), D(4), D(2), D(5))
    assert (r["state_code"], r["zip"], r["country"]) == ("TX", "75001", "US")
    assert h[1]["can_halve"] is False and h[1]["length"] is None


def test_decisions(tables):
    d = {r["order_id"]: r for r in shipping.shipping_decision(tables).collect()}
    assert d[3]["decision"] == "big_shipping" and d[3]["price"] == D(105)
    assert d[4]["decision"] == "two_parcels" and d[4]["parcel_service"] == "Amazon UPS Ground"
    assert d[1]["decision"] == "no_rate" and d[1]["service"] is None

"""Uploaded sheets, brand names, purchase proposals, listing quantities, margin audit and the history of
withheld orders, on small rows made up for the tests and against plain Python over a whole snapshot."""

from __future__ import annotations

import math

import pytest

from builders import T0, D, frame, snapshot
from partsledger.operators import reports, uploads


def _template(id_, code, **more):
    return dict(id=id_, default_code=code, name=f"part {id_}", active=True, company_id=1, type="product",
                product_variant_ids=[id_ * 10], purchased_product_qty=D(0), weight_uom_name="lb", write_date=T0) | more


def _offer(id_, template, vendor, **more):
    return dict(id=id_, product_tmpl_id=template, name=vendor, min_qty=D(1), delay=2, create_date=T0) | more


def _partner(id_, name):
    return dict(id=id_, name=name, active=True, is_company=True, customer_rank=0, supplier_rank=1, lang="en_US",
                type="contact", create_date=T0)


RULE = dict(name="OP/1", product_min_qty=5.0, product_max_qty=20.0, qty_multiple=6.0, active=True)
BRANDS = [dict(id=1, x_name="Acme", x_short_name="ACM"), dict(id=2, x_name="Acme", x_short_name="AC2"),
          dict(id=3, x_name="Bolt", x_short_name="BLT")]
CATALOG = dict(
    x_brands=BRANDS, res_partner=[_partner(1, "Acme Parts"), _partner(2, "Bolt Supply")],
    product_template=[_template(100, "ACM-12", orderpoints=[RULE], x_upc="1"), _template(101, "ACM-12"),
                      _template(200, "ACM-20")],
    product_supplierinfo=[_offer(1, 100, 1, x_vendor_status="primary", price=D(5)), _offer(2, 100, 2, price=D(6)),
                          _offer(3, 101, 1), _offer(4, 200, 99)])


def test_brand_directory_takes_the_latest_of_equal_names(spark):
    aliases = [dict(id=9, x_brand=2, x_name="B"), dict(id=8, x_brand=2, x_name="Z"), dict(id=10, x_brand=2, x_name="B"),
               dict(id=11, x_brand=77, x_name="unknown brand")]
    tables = frame(spark, "x_brands", BRANDS), frame(spark, "x_brand_mapping", aliases)
    assert {r.brand: r.codes for r in uploads.brand_directory(*tables).collect()} == {
        "Acme": ["AC2", "Z", "B", "B"], "Bolt": ["BLT"]}
    assert [r.brand for r in uploads.brand_directory(*tables, name="Bolt").collect()] == ["Bolt"]


def test_vendor_sheet_applies_rows_in_order_and_only_once(spark):
    row = dict(brand="Acme", part_number="12.0")
    tables = snapshot(spark, **CATALOG, vendor_price_sheet=[
        dict(row_no=2, vendor="Bolt Supply", name="", price=D(8), qty_multiple=9.0, product_name="it's", **row),
        dict(row_no=1, vendor="Acme Parts", name="new name", price=D(7), qty_multiple=4.0, x_upc="2", **row),
        dict(row_no=3, vendor="acme parts", weight=D(3), price=D(99), **row),
        dict(row_no=4, vendor="Acme Parts", brand="Acme", part_number="20", name="no vendor on file"),
        dict(row_no=5, vendor="Acme Parts", brand="acme", part_number="12", name="unknown brand")])
    templates, offers, reached = uploads.vendor_sheet(tables.vendor_price_sheet, tables)
    first = uploads.uploaded_products(templates, offers, reached).collect()
    assert [r.product_tmpl_id for r in first] == [100]
    got = first[0]
    assert (got.name, got.weight, got.x_upc, got.standard_price, got.qty_multiple) == ("new name", D(3), "2", D(7), 4.0)
    assert [(o.id, o.price, o.product_name) for o in got.offers] == [(1, D(7), None), (2, D(8), "it s")]
    again = tables.replace(product_template=templates, product_supplierinfo=offers)
    assert uploads.uploaded_products(*uploads.vendor_sheet(tables.vendor_price_sheet, again)).collect() == first


def test_new_products_get_one_offer_from_the_first_known_vendor(spark):
    sheet = [dict(row_no=n, vendor=v, brand=b, part_number=p, price=D(n)) for n, v, b, p in [
        (1, "Nobody", "Acme", "55"), (3, "Bolt Supply", "Acme", "55.1"), (2, "Acme Parts", "Acme", "55"),
        (4, "Nobody", "Bolt", "7"), (5, "Acme Parts", "Acme", "12"), (6, "Acme Parts", "?", "9"),
        (7, "Acme Parts", "Acme", "20")]]
    tables = snapshot(spark, **CATALOG, new_product_sheet=sheet)
    templates, offers = uploads.new_products(tables.new_product_sheet, tables)
    made = {r.default_code: r for r in templates.collect()}
    assert set(made) == {"ACM-55", "BLT-7", "ACM-20"}
    assert all(r.type == "product" and r.route_ids == [6] for r in made.values())
    assert {(r.default_code, r.row_no, r["name"], r.price) for r in offers.collect()} == {
        ("ACM-55", 2, 1, D(2)), ("ACM-20", 7, 1, D(7))}
    assert all(made[r.default_code].id == r.product_tmpl_id for r in offers.collect())


def test_purchase_proposals_fill_up_in_multiples(spark):
    def product(id_, **rule):
        return _template(id_, f"ACM-{id_}", route_ids=[5], orderpoints=[RULE | rule])

    quants = [dict(id=i, product_id=i * 10, location_id=8, company_id=1, quantity=D(q), reserved_quantity=D(0), in_date=T0)
              for i, q in ((1, 3), (2, 5), (3, 1), (4, 2))]
    buys = [dict(id=1, order_id=1, product_id=30, price_unit=D(1), product_uom_qty=D(4), qty_received=D(2),
                 state="purchase", write_date=T0, date_planned=T0),
            dict(id=2, order_id=1, product_id=30, price_unit=D(1), product_uom_qty=D(1), qty_received=D(9),
                 state="purchase", write_date=T0, date_planned=T0)]
    tables = snapshot(spark, product_template=[product(1), product(2), product(3, qty_multiple=0.0),
                                               product(4, product_max_qty=2.0)],
                      stock_quant=quants, purchase_order_line=buys, res_partner=[_partner(1, "Acme Parts")],
                      product_supplierinfo=[_offer(1, 1, 1, price=D("0.5"))])
    got = {r.product_tmpl_id: (r.stock, r.quantity, r.vendor_id, r.amount) for r in reports.purchase_proposals(tables).collect()}
    assert got == {1: (D(3), D(18), 1, D(9)), 3: (D(3), D(17), None, None)}

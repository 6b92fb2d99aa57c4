"""Worked intake, SKU and listing examples on hand-built feeds and catalogs.
All names, phones and addresses are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import D, T0, frame, snapshot
from partsledger.functions.skus import parse_skus
from partsledger.operators import intake


def test_sku_examples(spark):
    rows = [("PS4-ACM-12-345-Q6-WH-987",), ("ACM-777-WH",), ("PS5-W-R-50A-WH",), ("PS4-WH-100-WH",), ("ABC",),
            ("PS3-ACM-QX1-WH",), (None,), ("",), ("PS4",), ("ACM-1-q12-WH",)]
    got = {r["sku"]: r for r in parse_skus(spark.createDataFrame(rows, "sku string")).collect()}
    r = got["PS4-ACM-12-345-Q6-WH-987"]
    assert (r.version, r.brand, r.part, r.case_qty, r.supplier, r.product_ref, r.valid) == \
        ("PS4", "ACM", "12-345", 6, "WH", 987, True)
    r = got["ACM-777-WH"]
    assert (r.version, r.brand, r.part, r.case_qty, r.supplier, r.product_ref) == (None, "ACM", "777", 1, "WH", None)
    r = got["PS5-W-R-50A-WH"]
    assert (r.version, r.brand, r.part, r.supplier) == ("PS5", "W-R", "50A", "WH")
    r = got["PS4-WH-100-WH"]
    assert (r.brand, r.part, r.supplier) == ("WH", "100", "WH")
    assert got["ACM-1-q12-WH"].case_qty == 12
    for bad in ("ABC", "PS3-ACM-QX1-WH", "", "PS4"):
        assert got[bad].valid is False and got[bad].brand is None
    assert got[None].valid is False


def _doc(order_id, number, items, *, state="AL", country="US", phone="3125550100", street1="1 Main St",
         street2=None, verified="Address validated", status="awaiting_shipment", store=208908, tags=None,
         email="buyer@example.com", received=T0, modify="2024-06-01T10:00:00.0000000",
         ship_by="2024-06-03T10:00:00.0000000", total=D(50)):
    return dict(orderId=order_id, orderNumber=number, orderDate="2024-06-01T09:00:00.0000000", modifyDate=modify,
                shipByDate=ship_by, orderStatus=status, customerEmail=email, orderTotal=total,
                shippingAmount=D(4), requestedShippingService="Std US D2D Dom", tagIds=tags,
                advancedOptions={"storeId": store},
                shipTo=dict(name="Pat Doe", phone=phone, street1=street1, street2=street2, city="Town", state=state,
                            postalCode="60601-1234", country=country, addressVerified=verified),
                items=[dict(lineItemKey=f"k{i}", sku=s, name="part", quantity=q, unitPrice=D(p))
                       for i, (s, q, p) in enumerate(items)], received_at=received)


STATES = [dict(id=1, name="Alabama", code="AL", country_id=233), dict(id=2, name="Virginia", code="VA", country_id=233),
          dict(id=3, name="West Virginia", code="WV", country_id=233),
          dict(id=4, name="Ontario", code="ON", country_id=38)]


@pytest.fixture(scope="module")
def run(spark):
    templates = [dict(id=1, default_code="ACM-12", name="a", active=True, type="product", product_variant_ids=[11],
                      x_sub_part_numbers=["ACM-12B"], x_part_number="12", weight=D(2), x_chemical=True,
                      purchased_product_qty=D(0), weight_uom_name="lb", write_date=T0),
                 dict(id=2, default_code="ACM-20", name="b", active=True, type="product", product_variant_ids=[21, 22],
                      x_sub_part_numbers=["DUP-1"], x_part_number="20", weight=None,
                      purchased_product_qty=D(0), weight_uom_name="lb", write_date=T0),
                 dict(id=3, default_code="ACM-30", name="c", active=True, type="product", product_variant_ids=[31],
                      x_sub_part_numbers=["DUP-1"], x_part_number="30", weight=D(1),
                      purchased_product_qty=D(0), weight_uom_name="lb", write_date=T0)]
    quants = [dict(id=1, product_id=11, location_id=8, company_id=1, quantity=D(5), reserved_quantity=D(0),
                   in_date=T0)]
    feed = [
        # 1: two lines of 3 units of one product with 5 free: not short; virginia is Virginia.
        _doc(1, "A-1", [("PS4-ACM-12-WH", 3, 10), ("PS4-ACM-12-WH", 3, 10)], state="virginia"),
        # 2: case of 3, unit price 10, quantity 2: 6 units at 3.34; short phone: held.
        _doc(2, "A-2", [("PS4-ACM-12-Q3-WH", 2, 10)], phone="5550100", state="Al."),
        # 3: PO box only in street2: not held, no note; a substitute part number resolves.
        _doc(3, "A-3", [("PS4-ACM-12B-WH", 1, 10)], phone="555-0100", street2="PO BOX 1"),
        # 4: an unknown product: held with the item in the note; PO BOX in street1.
        _doc(4, "A-4", [("PS4-ACM-12-WH", 1, 10), ("PS4-ZZZ-9-WH", 2, Decimal("7.50"))], street1="PO BOX 7"),
        # 5: a substitute number on two products: rejected.
        _doc(5, "A-5", [("PS4-DUP-1-WH", 1, 10)]),
        # 6: an unsupported version: not supported.
        _doc(6, "A-6", [("PS4-ACM-12-WH", 1, 10), ("PC2-ACM-12-WH", 1, 10)]),
        # 7: tags (even empty) on an order: not supported.
        _doc(7, "A-7", [("PS4-ACM-12-WH", 1, 10)], tags=[]),
        # 8: redelivered: the later revision is cancelled, so it is not taken.
        _doc(8, "A-8", [("PS4-ACM-12-WH", 1, 10)]),
        _doc(8, "A-8", [("PS4-ACM-12-WH", 1, 10)], status="cancelled", modify="2024-06-02T10:00:00.0000000",
             received=T0 + dt.timedelta(days=1)),
        # 9: already stored in the ERP.
        _doc(9, "A-9", [("PS4-ACM-12-WH", 1, 10)]),
        # 10: unknown country: rejected.
        _doc(10, "A-10", [("PS4-ACM-12-WH", 1, 10)], country="MX"),
        # 11: quantity 0: rejected; exact redelivered copy.
        _doc(11, "A-11", [("PS4-ACM-12-WH", 0, 10)]),
        _doc(11, "A-11", [("PS4-ACM-12-WH", 0, 10)]),
    ]
    orders = [dict(id=1, name="S1", partner_id=1, state="sale", date_order=T0, x_marketplace_id="A-9",
                   validity_date=T0, write_date=T0)]
    t = snapshot(spark, product_template=templates, stock_quant=quants, res_country_state=STATES,
                 sale_order=orders)
    t = t.replace(order_feed=frame(spark, "order_feed", feed))
    return intake.intake(t.order_feed, t, as_of="2024-06-01 00:00:00")


def _rows(df, key="orderId"):
    return {r[key]: r for r in df.collect()}


def test_order_sets(run):
    assert set(_rows(run.docs)) == {1, 2, 3, 4, 5, 10, 11}
    created = _rows(run.created)
    assert set(created) == {1, 2, 3, 4}
    rejects = {r["orderId"]: r["reasons"] for r in run.rejects.collect()}
    assert rejects == {5: ["ambiguous product"], 10: ["unknown country", "unknown state"], 11: ["no units"]}


def test_lines_holds_and_shortfall(run):
    lines = {(r["orderId"], r["item_index"]): r for r in run.lines.collect()}
    assert lines[(2, 0)]["units"] == 6 and lines[(2, 0)]["price_unit"] == D("3.34")
    assert lines[(2, 0)]["lead_days"] == 2 and lines[(2, 0)]["line_item_key"] == "k0"
    assert (4, 1) not in lines
    holds = _rows(run.holds)
    assert (holds[2]["held"], holds[2]["note"]) == (True, "Address validation failed, invalid phone")
    assert (holds[3]["held"], holds[3]["po_box"], holds[3]["note"]) == (False, False, None)
    assert holds[4]["held"] and holds[4]["po_box"]
    assert holds[4]["note"] == ("Order not found products: PS4-ZZZ-9-WH Quantity in order 2 "
                                "Total price for product 15.00  PO BOX")
    short = {r["orderId"]: r["short"] for r in run.shortfall.collect()}
    assert short[1] is False and short[2] is True


def test_customers_states_and_profile(run):
    cust = _rows(run.customers)
    assert cust[1]["phone"] == "3125550100" and cust[1]["zip"] == "60601"
    assert cust[1]["state_id"] == 2 and cust[2]["state_id"] == 1
    assert cust[3]["street2"] == "PO BOX 1" and cust[1]["street2"] is None
    prof = _rows(run.profile)
    assert prof[1]["weight"] == D("12.000") and prof[1]["chemical"] is True
    resolved = {(r["orderId"], r["item_index"]): r["method"] for r in run.items.collect()}
    assert resolved[(3, 0)] == "substitute" and resolved[(1, 0)] == "code" and resolved[(4, 1)] is None


def test_match_listings_against_all_pairs(spark):
    templates = frame(spark, "product_template", [
        dict(id=1, default_code="ACM-12", name="a", active=True, type="product", product_variant_ids=[1],
             purchased_product_qty=D(0), weight_uom_name="lb", write_date=T0),
        dict(id=2, default_code="XYZ-1", name="b", active=True, type="product", product_variant_ids=[2],
             purchased_product_qty=D(0), weight_uom_name="lb", write_date=T0),
        dict(id=3, default_code=None, name="c", active=True, type="product", product_variant_ids=[3],
             purchased_product_qty=D(0), weight_uom_name="lb", write_date=T0)])
    listings = frame(spark, "x_marketplace_sku", [
        dict(id=i, channel="amazon", x_name=s, create_date=T0)
        for i, s in enumerate(["PS4-ACM-123-WH", "PS4-ACM-123-WH", "acm-12", "ACM-1", "QACM-12X", "XYZ-1"])])
    got = sorted((r[0], r[1]) for r in intake.match_listings(templates, listings).collect())
    # Brute force: every (code, listing) pair tested with a substring check.
    want = sorted((t.id, l.id) for t in templates.collect() if t.default_code
                  for l in listings.collect() if t.default_code in l.x_name)
    assert got == want
    assert (2, 5) in got and (1, 0) in got and (1, 1) in got


def test_resolve_states_prefers_exact_match(spark):
    docs = frame(spark, "order_feed", [
        _doc(1, "B-1", [], state="virginia"), _doc(2, "B-2", [], state="W.V."), _doc(3, "B-3", [], state="v"),
        _doc(4, "B-4", [], state="ontario", country="CA"), _doc(5, "B-5", [], state=None)])
    got = {r["orderId"]: r["state_id"] for r in intake.resolve_states(docs, frame(spark, "res_country_state", STATES)).collect()}
    assert got == {1: 2, 2: 3, 3: None, 4: 4, 5: None}


def test_brand_aliases_stand_in_for_codes_the_catalog_lacks(spark):
    def product(id_, code, subs=None, active=True):
        return dict(id=id_, default_code=code, name=code, active=active, type="product", product_variant_ids=[id_ * 10],
                    x_sub_part_numbers=subs)

    t = snapshot(
        spark, x_brands=[dict(id=1, x_name="Acme", x_short_name="ACM"), dict(id=2, x_name="Bolt", x_short_name="BLT")],
        # AKM is entered for a brand that does not exist, then for Acme, then for Bolt.
        x_brand_mapping=[dict(id=1, x_brand=9, x_name="AKM"), dict(id=2, x_brand=1, x_name="AKM"),
                         dict(id=3, x_brand=2, x_name="AKM"), dict(id=4, x_brand=1, x_name="TWO")],
        product_template=[product(1, "ACM-1", ["ACM-1B", "AKM-1C"]), product(2, "AKM-2"), product(3, "ACM-2"),
                          product(4, "TWO-3"), product(5, "TWO-3"), product(6, "ACM-3"), product(7, "BLT-1")],
        order_feed=[_doc(1, "A-1", [(f"PS4-{key}-WH", 1, 10) for key in (
            "AKM-1", "AKM-2", "AKM-1B", "AKM-1C", "TWO-3", "ZZZ-1")])])
    rows = intake.resolve_items(intake.feed_items(t.order_feed), t.product_template, t.x_brands, t.x_brand_mapping)
    # AKM-1C is looked up as ACM-1C, and TWO-3 is a code itself, though not one product's.
    assert [(r.product_tmpl_id, r.method) for r in rows.orderBy("item_index").collect()] == [
        (1, "alias"), (2, "code"), (1, "substitute"), (None, None), (None, None), (None, None)]


def test_tied_revisions_go_to_the_fuller_document_then_the_lowest_number(spark):
    docs = [_doc(1, "B", []), _doc(1, "A", [], status="shipped"), _doc(1, "A", [], status="on_hold"),
            _doc(1, "0", [], email=None), _doc(2, "X", [], modify=None), _doc(2, "Y", [])]
    rows = intake.feed_latest_revision(frame(spark, "order_feed", docs)).orderBy("orderId").collect()
    assert [(r.orderNumber, r.orderStatus, r.copies) for r in rows] == [("A", "on_hold", 4), ("Y", "awaiting_shipment", 2)]

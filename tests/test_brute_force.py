"""Jobs whose result has no exact SQL statement, checked against brute-force
versions computed in plain Python from the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np

from results import data_dir
from partsledger.operators import reports, shipping
from partsledger.sources.erp import load_tables


def test_approx_customer_reach_within_five_percent(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    got = {(r["marketplace"], r["month"]): r for r in reports.approx_customer_reach(t.sale_order).collect()}
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in t.sale_order.select("x_marketplace_name", "date_order", "partner_id").collect():
        key = (r[0], r[1].date().replace(day=1))
        exact[key].add(r[2])
        counts[key] += 1
    assert set(got) == set(exact)
    for key, partners in exact.items():
        assert abs(got[key]["customers"] - len(partners)) <= 0.05 * len(partners)
        assert got[key]["orders"] == counts[key]


def test_order_value_quantiles_rank_error(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    got = {r["marketplace"]: r for r in reports.order_value_quantiles(t).collect()}
    marketplace = {r[0]: r[1] for r in t.sale_order.select("id", "x_marketplace_name").collect()}
    values = defaultdict(lambda: defaultdict(float))
    for r in t.sale_order_line.where("is_delivery = false").select("order_id", "price_total").collect():
        if r[0] in marketplace:
            values[marketplace[r[0]]][r[0]] += float(r[1])
    for mk, per_order in values.items():
        vals = sorted(round(v, 2) for v in per_order.values())
        n = len(vals)
        assert got[mk]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = float(got[mk][col])
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 0.005]
            assert ranks, (mk, col)
            assert min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n), (mk, col)


def test_demand_forecast_matches_least_squares(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    got = {r["product_tmpl_id"]: r for r in reports.demand_forecast(t.sale_order_line, t.product_template).collect()}
    variant_of = {}
    for r in t.product_template.select("id", "product_variant_ids").collect():
        for v in r[1] or []:
            variant_of.setdefault(v, []).append(r[0])
    m0 = dt.datetime(2024, 12, 1)
    months = [(m0.year * 12 + m0.month - 1 - k) for k in range(6, 0, -1)]
    series = defaultdict(lambda: np.zeros(6))
    for r in t.sale_order_line.select("product_id", "create_date", "product_uom_qty").collect():
        if r[0] is None or r[1] is None:
            continue
        idx = r[1].year * 12 + r[1].month - 1
        if idx in months:
            for tmpl in variant_of.get(r[0], []):
                series[tmpl][months.index(idx)] += float(r[2])
    assert set(got) == set(series)
    x = np.arange(6)
    for tmpl, y in series.items():
        slope, intercept = np.polyfit(x, y, 1)
        forecast = max(intercept + slope * 7, 0.0)
        assert abs(got[tmpl]["forecast_units"] - forecast) < 1e-3 + 1e-6 * abs(forecast)
        assert abs(got[tmpl]["mean_units"] - y.mean()) < 1e-3


def test_brand_aliases_from_codes(spark):
    t = load_tables(spark, data_dir("odd"))
    got = {r["brand_id"]: r["names"] for r in reports.brand_aliases(t.product_template).collect()}
    want = defaultdict(set)
    short = {}
    for r in t.product_template.select("x_brand", "x_brand_short", "default_code", "x_part_number").collect():
        if r[0] is None:
            continue
        short[r[0]] = min(x for x in [short.get(r[0]), r[1]] if x is not None) if (r[1] or short.get(r[0])) else None
        code, part = r[2], r[3]
        if code and part is not None and code.endswith("-" + part):
            want[r[0]].add(code[: len(code) - len(part) - 1])
    for brand, names in got.items():
        assert names[0] == short[brand]
        assert names[1:] == sorted(p for p in want[brand] if p not in ("", short[brand]))


def test_carrier_services_parse_names(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    got = {r["delivery_name"]: r for r in shipping.carrier_services(t.delivery_prices).collect()}
    row = got["Amazon UPS Ground Signature Required"]
    assert (row["service"], row["signature"], row["carrier_code"], row["service_code"]) == \
        ("UPS Ground", True, "ups", "ups_ground")
    assert got["Amazon Fedex 2nd Day"]["carrier_code"] == "fedex"


def test_duplicate_customers_chain_of_contacts(spark):
    from builders import T0, frame
    from partsledger.operators.customers import duplicate_customers

    def partner(pid, email=None, phone=None):
        return dict(id=pid, name=f"p{pid}", email=email, phone=phone, active=True, is_company=False,
                    customer_rank=1, supplier_rank=0, lang="en_US", type="contact", create_date=T0)

    # Made-up contacts: 1-2 share an email (case and spaces differ), 2-3 share a phone written two ways,
    # 3-4 share a phone with an extension; 5 and 6 only share a short phone and blank emails, so they stay apart.
    rows = [partner(1, "Pat@Example.com"), partner(2, " pat@example.com", "+1 312-555-0100"),
            partner(3, None, "(312) 555-0100"), partner(4, "other@example.com", "312 555 0100 ext. 7"),
            partner(5, "", "5550100"), partner(6, " ", "5550100"), partner(7, "solo@example.com")]
    got = {r["partner_id"]: (r["group_id"], r["size"]) for r in duplicate_customers(frame(spark, "res_partner", rows)).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4)}

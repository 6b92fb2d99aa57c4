"""Test tables, DuckDB over them, and a result comparison that ignores row order."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

ERP_TABLES = ("res_country_state", "res_partner", "product_template", "product_supplierinfo",
              "purchase_order_line", "stock_move", "stock_quant", "x_marketplace_sku", "sale_order",
              "sale_order_line", "delivery_prices", "order_feed", "x_brands", "x_brand_mapping")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for table in ERP_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(row[i]) for i in range(len(row))) for row in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-6):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, want in zip(actual, expected):
        assert len(got) == len(want)
        for g, w in zip(got, want):
            if isinstance(g, float) and isinstance(w, float):
                assert abs(g - w) <= tol * max(1.0, abs(w)), (got, want)
            else:
                assert g == w, (got, want)

"""Checks a loaded ERP snapshot for bad ids and dangling references.

Every rule is an anti-join or a grouped count, so the check scales with the
tables; violating rows are listed, and :func:`clean_snapshot` splits a table
into its clean rows and its quarantined rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsledger.sources.erp import ErpTables

ID_TABLES = ("sale_order", "sale_order_line", "res_partner", "res_country_state", "product_template",
             "product_supplierinfo", "purchase_order_line", "stock_move", "stock_quant")


def _violations(table: str, rows: DataFrame, rule: str) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), F.col("row_id").cast("bigint"), F.lit(rule).alias("rule"))


def _bad_ids(table: str, df: DataFrame) -> DataFrame:
    nulls = df.where(F.col("id").isNull()).select(F.lit(None).cast("bigint").alias("row_id"))
    repeated = df.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("row_id")).count() \
        .where(F.col("count") > 1).select("row_id")
    return _violations(table, nulls.unionByName(repeated), "bad id")


def _orphans(table: str, df: DataFrame, ref: str, keys: DataFrame, rule: str) -> DataFrame:
    rows = df.where(F.col(ref).isNotNull()).select(F.col("id").alias("row_id"), F.col(ref).alias("_ref"))
    return _violations(table, rows.join(keys.select(F.col("k").alias("_ref")).distinct(), "_ref", "left_anti"), rule).distinct()


def snapshot_violations(tables: ErpTables) -> DataFrame:
    """One row per violation: (table_name, row_id, rule)."""
    parts = [_bad_ids(name, getattr(tables, name)) for name in ID_TABLES]
    ids = {name: getattr(tables, name).select(F.col("id").alias("k")) for name in
           ("sale_order", "res_partner", "res_country_state", "product_template")}
    variants = tables.product_template.select(F.explode("product_variant_ids").alias("k"))
    parts += [
        _orphans("sale_order_line", tables.sale_order_line, "order_id", ids["sale_order"], "orphan order"),
        _orphans("sale_order", tables.sale_order, "partner_id", ids["res_partner"], "orphan partner"),
        _orphans("product_supplierinfo", tables.product_supplierinfo, "product_tmpl_id", ids["product_template"],
                 "orphan template"),
        _orphans("product_supplierinfo", tables.product_supplierinfo, "name", ids["res_partner"], "orphan vendor"),
        _orphans("res_partner", tables.res_partner, "state_id", ids["res_country_state"], "orphan state"),
    ]
    for name in ("sale_order_line", "purchase_order_line", "stock_move", "stock_quant"):
        parts.append(_orphans(name, getattr(tables, name), "product_id", variants, "orphan product"))
    return reduce(DataFrame.unionByName, parts)


def clean_snapshot(df: DataFrame, table: str, violations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of one table: rows named by a violation,
    and rows with a NULL id, are quarantined."""
    bad = violations.where(F.col("table_name") == table).select(F.col("row_id").alias("id")).distinct()
    clean = df.where(F.col("id").isNotNull()).join(bad, "id", "left_anti")
    quarantined = df.where(F.col("id").isNull()).unionByName(df.join(bad, "id", "left_semi"))
    return clean, quarantined

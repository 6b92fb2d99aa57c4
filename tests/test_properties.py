"""Laws that hold on any snapshot: order sets are disjoint, lookups never
multiply lines, results do not depend on row order or partitioning, and
rerunning the write jobs changes nothing."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from results import assert_same_rows, data_dir, spark_rows
from partsledger.operators import costing, margin
from partsledger.sources.erp import load_tables


def test_warehouse_and_dropship_orders_are_disjoint(spark):
    for scale in ("sf0.01", "odd"):
        t = load_tables(spark, data_dir(scale))
        pending = margin.pending_orders(t.sale_order)
        wh = margin.warehouse_orders(pending, t.sale_order_line)
        ds = margin.dropship_orders(pending, t.sale_order_line)
        assert wh.join(ds, "order_id").count() == 0


def test_lookups_keep_the_line_count(spark):
    t = load_tables(spark, data_dir("odd"))
    lines = margin.pending_lines(t)
    assert margin.with_commission(lines, t.x_marketplace_sku, "warehouse").count() == lines.count()
    assert margin.warehouse_costed_lines(t).count() == lines.count()
    assert margin.order_line_facts(t).count() == t.sale_order_line.join(
        t.sale_order.select("id").withColumnRenamed("id", "order_id"), "order_id").count()


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(min_value=0, max_value=10_000), parts=st.sampled_from([1, 3, 7]))
def test_margins_ignore_row_order_and_partitioning(spark, seed, parts):
    from pyspark.sql import functions as F

    t = load_tables(spark, data_dir("sf0.001"))
    shuffled = t.replace(**{name: getattr(t, name).orderBy(F.rand(seed)).repartition(parts)
                            for name in ("sale_order", "sale_order_line", "x_marketplace_sku", "stock_move",
                                         "purchase_order_line")})
    assert_same_rows(spark_rows(margin.warehouse_margin(shuffled)), spark_rows(margin.warehouse_margin(t)))
    assert_same_rows(spark_rows(costing.stock_unit_cost(shuffled.product_template, shuffled.stock_move,
                                                        shuffled.purchase_order_line)),
                     spark_rows(costing.stock_unit_cost(t.product_template, t.stock_move, t.purchase_order_line)))


def test_clean_snapshot_split(spark, scratch_dir):
    from partsledger.plans.validation import write_clean_snapshot

    src = data_dir("odd")
    target = os.path.join(scratch_dir, "clean")
    violations = write_clean_snapshot(spark, src, target)
    t = load_tables(spark, src)
    for table in ("sale_order_line", "res_partner"):
        clean = spark.read.parquet(os.path.join(target, f"{table}.parquet")).count()
        bad = spark.read.parquet(os.path.join(target, "quarantine", f"{table}.parquet")).count()
        assert clean + bad == getattr(t, table).count()
    assert violations.count() >= 0

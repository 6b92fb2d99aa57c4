"""Order intake jobs: feed documents against one ERP snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.operators import intake, reconciliation
from partsledger.session import checkpoint_root, materialize
from partsledger.sources.erp import load_tables


def _run(spark: SparkSession, source: str) -> intake.IntakeFrames:
    checkpoint_root(spark)
    t = load_tables(spark, source)
    return intake.intake(t.order_feed, t)


def _documents(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return intake.supported_documents(t.order_feed, t.sale_order)


def feed_awaiting_shipment(spark: SparkSession, source: str) -> DataFrame:
    return intake.feed_awaiting_shipment(load_tables(spark, source).order_feed)


def feed_latest_revision(spark: SparkSession, source: str) -> DataFrame:
    return intake.feed_latest_revision(load_tables(spark, source).order_feed)


def parse_skus(spark: SparkSession, source: str) -> DataFrame:
    from partsledger.functions.skus import parse_skus as parse

    feed = load_tables(spark, source).order_feed
    skus = feed.select(F.explode("items.sku").alias("sku")).where(F.col("sku").isNotNull()).distinct()
    return parse(skus, "sku")


def eligible_orders(spark: SparkSession, source: str) -> DataFrame:
    return intake.eligible_orders(load_tables(spark, source).order_feed).select("orderId", "orderNumber")


def new_orders(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return intake.new_orders(intake.eligible_orders(t.order_feed), t.sale_order)


def supported_orders(spark: SparkSession, source: str) -> DataFrame:
    return _documents(spark, source).select("orderId")


def normalize_customers(spark: SparkSession, source: str) -> DataFrame:
    docs = materialize(_documents(spark, source), "intake_documents")
    return intake.normalize_customers(docs, load_tables(spark, source).res_country_state)


def resolve_states(spark: SparkSession, source: str) -> DataFrame:
    return intake.resolve_states(_documents(spark, source), load_tables(spark, source).res_country_state)


def order_headers(spark: SparkSession, source: str) -> DataFrame:
    return intake.order_headers(_documents(spark, source))


def resolve_products(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).items.select("orderId", "item_index", "product_tmpl_id", "product_id", "method")


def order_lines(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).lines.drop("product_tmpl_id", "part", "price_total")


def order_holds(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).holds


def stock_shortfall(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).shortfall


def stock_allocation(spark: SparkSession, source: str) -> DataFrame:
    return intake.stock_allocation(_run(spark, source), load_tables(spark, source).stock_quant)


def feed_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    return reconciliation.feed_reconciliation(load_tables(spark, source))


def order_profile(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).profile


def part_number_set(spark: SparkSession, source: str) -> DataFrame:
    run = _run(spark, source)
    return intake.part_number_set(run.lines, load_tables(spark, source).product_template)


def order_intake(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source).created


def auto_ship_orders(spark: SparkSession, source: str) -> DataFrame:
    return intake.auto_ship_orders(_run(spark, source))


def match_listings(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return intake.match_listings(t.product_template, t.x_marketplace_sku)

"""Sales, restocking, customer and listing report jobs over one ERP snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partsledger.operators import customers, reports
from partsledger.session import checkpoint_root
from partsledger.sources.erp import load_tables


def sales_by_state(spark: SparkSession, source: str) -> DataFrame:
    return reports.sales_by_state(load_tables(spark, source))


def state_sales_bands(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return reports.state_sales_bands(reports.sales_by_state(t), reports.us_map_states(t.res_country_state))


def monthly_demand(spark: SparkSession, source: str) -> DataFrame:
    return reports.monthly_demand(load_tables(spark, source).sale_order_line)


def preferred_vendor(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return reports.preferred_vendor(t.product_supplierinfo, t.res_partner)


def vendor_catalog(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return reports.vendor_catalog(t.product_template, t.product_supplierinfo)


def restock_candidates(spark: SparkSession, source: str) -> DataFrame:
    return reports.restock_candidates(load_tables(spark, source).product_template)


def purchase_report(spark: SparkSession, source: str) -> DataFrame:
    return reports.purchase_report(load_tables(spark, source))


def purchase_proposals(spark: SparkSession, source: str) -> DataFrame:
    return reports.purchase_proposals(load_tables(spark, source))


def reorder_alerts(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return reports.reorder_alerts(t.product_template, t.stock_quant)


def dead_stock(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return reports.dead_stock(t.product_template, t.stock_quant, t.sale_order_line)


def brand_aliases(spark: SparkSession, source: str) -> DataFrame:
    return reports.brand_aliases(load_tables(spark, source).product_template)


def top_products_by_revenue(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_products_by_revenue(load_tables(spark, source))


def repeat_customers(spark: SparkSession, source: str) -> DataFrame:
    return reports.repeat_customers(load_tables(spark, source).sale_order)


def approx_customer_reach(spark: SparkSession, source: str) -> DataFrame:
    return reports.approx_customer_reach(load_tables(spark, source).sale_order)


def order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return reports.order_value_quantiles(load_tables(spark, source))


def demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return reports.demand_forecast(t.sale_order_line, t.product_template)


def unlisted_skus(spark: SparkSession, source: str) -> DataFrame:
    return reports.unlisted_skus(load_tables(spark, source))


def listing_fee_conflicts(spark: SparkSession, source: str) -> DataFrame:
    return reports.listing_fee_conflicts(load_tables(spark, source).x_marketplace_sku)


def feed_arrival_lag(spark: SparkSession, source: str) -> DataFrame:
    return reports.feed_arrival_lag(load_tables(spark, source).order_feed)


def duplicate_customers(spark: SparkSession, source: str) -> DataFrame:
    checkpoint_root(spark)
    return customers.duplicate_customers(load_tables(spark, source).res_partner)


def export_purchase_report(spark: SparkSession, source: str, path: str) -> str:
    """Writes the restocking report as CSV under its column headers."""
    from partsledger.sources.sinks import export_report

    return export_report(reports.purchase_report(load_tables(spark, source)), path,
                         list(reports.PURCHASE_REPORT_HEADERS))

"""Comparing the marketplaces' orders with the ERP's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsledger.operators.intake import revision_order
from partsledger.sources.erp import ErpTables


def feed_reconciliation(tables: ErpTables) -> DataFrame:
    """Every feed order beside the ERP order with its number: lost ones stand alone, and pairs show the difference
    of their totals and whether only one side is cancelled."""
    feed, total = tables.order_feed, F.col("orderTotal")
    latest = F.struct(revision_order(feed).alias("revision"), total.isNull().alias("no_total"), total)
    feed_side = (feed.groupBy("orderId").agg(F.min_by(F.struct("orderNumber", "orderStatus", "orderTotal"), latest).alias("d"))
                 .select("orderId", "d.orderNumber", F.col("d.orderStatus").alias("feed_status"),
                         F.col("d.orderTotal").alias("feed_total")))
    orders = tables.sale_order.where(F.col("x_marketplace_id").isNotNull()).select(
        F.col("id").alias("order_id"), "x_marketplace_id", F.col("state").alias("erp_state"), "x_customer_delivery_paid")
    goods = (tables.sale_order_line.where(~F.col("is_delivery")).groupBy("order_id")
             .agg(F.sum("price_total").alias("goods")))
    erp_total = (F.coalesce("goods", F.lit(0)) + F.coalesce("x_customer_delivery_paid", F.lit(0))).cast("decimal(28,2)")
    erp_side = orders.join(goods, "order_id", "left").withColumn("erp_total", erp_total)
    one_cancelled = (F.col("feed_status") == "cancelled") != (F.col("erp_state") == "cancel")
    return feed_side.join(erp_side, F.col("orderNumber") == F.col("x_marketplace_id"), "full").select(
        F.coalesce("orderNumber", "x_marketplace_id").alias("order_number"), "orderId", "order_id", "feed_status",
        "erp_state", "feed_total", "erp_total", (F.col("erp_total") - F.col("feed_total")).alias("difference"),
        F.coalesce(one_cancelled, F.lit(False)).alias("cancel_conflict"))

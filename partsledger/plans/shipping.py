"""Shipping jobs over one ERP snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partsledger.operators import shipping
from partsledger.session import materialize, new_folder
from partsledger.sources.erp import load_tables
from partsledger.sources.outbox import put


def shipping_zones(spark: SparkSession, source: str) -> DataFrame:
    return shipping.shipping_zones(load_tables(spark, source).res_country_state)


def shipping_candidates(spark: SparkSession, source: str) -> DataFrame:
    return shipping.shipping_candidates(load_tables(spark, source))


def half_parcel(spark: SparkSession, source: str) -> DataFrame:
    return shipping.half_parcel(load_tables(spark, source))


def cheapest_rate(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return shipping.cheapest_rate(shipping.shipping_candidates(t), t.delivery_prices)


def shipping_decision(spark: SparkSession, source: str) -> DataFrame:
    return shipping.shipping_decision(load_tables(spark, source)).drop("parcel_price")


def rate_requests(spark: SparkSession, source: str) -> DataFrame:
    """Writes the quote requests to a fresh outbox under the shared folder and returns them."""
    return write_rate_requests(spark, source, new_folder(spark, "rate_requests"))


def carrier_services(spark: SparkSession, source: str) -> DataFrame:
    return shipping.carrier_services(load_tables(spark, source).delivery_prices)


def write_rate_requests(spark: SparkSession, source: str, outbox: str) -> DataFrame:
    """Adds one JSON quote request for each order and service to ``outbox``, unless it had it before, and returns
    the requests."""
    t = load_tables(spark, source)
    requests = materialize(shipping.rate_requests(t), "rate_requests")
    docs = shipping.rate_request_documents(requests, shipping.carrier_services(t.delivery_prices))
    put(docs, outbox, ["order_id", "delivery_name"], "request")
    return requests

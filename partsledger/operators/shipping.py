"""Shipping: allowed services, half-parcel quotes and the delivery decision.

The service rules are a small rule table joined to orders on the service
level; the other rule columns (chemical, heavy, PO box, in zone) are tested
null-safely after the equi-join, so each order meets only the handful of
rules of its level. Quotes are joined on (order, service name), never
compared across orders.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, IntegerType, StringType, StructField, StructType

from partsledger.functions import rules
from partsledger.functions.exprs import first_variant, is_true, not_true
from partsledger.operators.costing import variant_templates
from partsledger.sources.erp import ErpTables
from partsledger.sources.sinks import hashed_id

# (level, chemical, heavy, po_box, zone, in_zone, rank, service, signature threshold); None matches anything,
# a NULL threshold never asks for a signature.
SERVICE_RULES = [
    ("Standard", True, None, None, None, None, 1, "UPS Ground", None),
    ("Standard", False, False, None, None, None, 1, "USPS First Class Mail", rules.SIGNATURE_TOTAL),
    ("Standard", False, True, False, None, None, 1, "UPS Ground", rules.SIGNATURE_TOTAL),
    ("Standard", False, True, False, None, None, 2, "USPS Priority Mail", rules.SIGNATURE_TOTAL),
    ("Standard", False, True, True, None, None, 1, "USPS Priority Mail", rules.SIGNATURE_TOTAL),
    ("SecondDay", None, None, None, "second_day", True, 1, "UPS Ground", rules.SECOND_DAY_ZONE_SIGNATURE_TOTAL),
    ("SecondDay", None, None, None, "second_day", False, 1, "UPS 2nd Day Air®", rules.SIGNATURE_TOTAL),
    ("Expedited", None, None, None, "expedited", True, 1, "UPS Ground", rules.SIGNATURE_TOTAL),
    ("Expedited", False, None, None, "expedited", False, 1, "UPS 2nd Day Air®", rules.SIGNATURE_TOTAL),
    ("Expedited", True, None, None, "expedited", False, 1, "Fedex 2nd Day", rules.SIGNATURE_TOTAL),
]

RULE_SCHEMA = StructType([
    StructField("level", StringType()), StructField("r_chemical", BooleanType()),
    StructField("r_heavy", BooleanType()), StructField("r_box", BooleanType()),
    StructField("zone", StringType()), StructField("r_in_zone", BooleanType()),
    StructField("rank", IntegerType()), StructField("service", StringType()),
    StructField("threshold", DecimalType(18, 2)),
])

# Carrier and service codes of the shipping platform, by service name.
CARRIER_SERVICES = [
    ("UPS Ground", "ups", "ups_ground"),
    ("USPS First Class Mail", "stamps_com", "usps_first_class_mail"),
    ("USPS Priority Mail", "stamps_com", "usps_priority_mail"),
    ("UPS 2nd Day Air®", "ups", "ups_2nd_day_air"),
    ("Fedex 2nd Day", "fedex", "fedex_2day"),
]


def service_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [r[:8] + (None if r[8] is None else Decimal(r[8]),) for r in SERVICE_RULES], RULE_SCHEMA)


def shipping_zones(states: DataFrame) -> DataFrame:
    """US states with their express, second-day and expedited zone flags."""
    us = states.where(F.col("country_id") == rules.US_COUNTRY_ID)
    second = F.col("code").isin(list(rules.SECOND_DAY_ZONE))
    return us.select(F.col("id").alias("state_id"), "code",
                     F.col("code").isin(list(rules.EXPRESS_ZONE)).alias("express"), second.alias("second_day"),
                     F.col("code").isin(list(rules.EXPEDITED_ZONE)).alias("expedited"))


def _template_of_variant(templates: DataFrame) -> DataFrame:
    """Per variant, the attributes of its template (the lowest-id one if several list it)."""
    attrs = templates.select(F.col("id").alias("product_tmpl_id"), "weight", "x_chemical", "x_length", "x_width",
                             "x_height")
    return variant_templates(templates).join(attrs, "product_tmpl_id")


def order_shipping_facts(tables: ErpTables) -> DataFrame:
    """Per order with a service level: total, goods pounds, chemical flag, PO box and zones."""
    orders = tables.sale_order.where(F.col("x_shipping_method").isin("Standard", "SecondDay", "Expedited")) \
        .select(F.col("id").alias("order_id"), F.col("x_shipping_method").alias("level"), "partner_id")
    variants = _template_of_variant(tables.product_template)
    lines = tables.sale_order_line.select("order_id", "product_id", "price_total", "product_uom_qty", "is_delivery") \
        .join(orders.select("order_id"), "order_id", "left_semi") \
        .join(variants.select("product_id", "weight", "x_chemical"), "product_id", "left")
    goods = not_true(F.col("is_delivery"))
    per_order = lines.groupBy("order_id").agg(
        F.sum("price_total").alias("total"),
        F.coalesce(F.sum(F.when(goods, F.coalesce(F.col("weight"), F.lit(0)) * F.col("product_uom_qty"))),
                   F.lit(0)).alias("pounds"),
        F.coalesce(F.bool_or(is_true(F.col("x_chemical"))), F.lit(False)).alias("chemical"))
    partners = tables.res_partner.select(F.col("id").alias("partner_id"), "street", "state_id")
    zones = shipping_zones(tables.res_country_state).select("state_id", "second_day", "expedited")
    return (orders.join(per_order, "order_id", "left").join(partners, "partner_id", "left")
            .join(F.broadcast(zones), "state_id", "left")
            .select("order_id", "level", F.coalesce("total", F.lit(0)).alias("total"),
                    F.coalesce("pounds", F.lit(0)).alias("pounds"),
                    F.coalesce("chemical", F.lit(False)).alias("chemical"),
                    (F.coalesce("pounds", F.lit(0)) * 16 >= rules.HEAVY_OUNCES).alias("heavy"),
                    F.coalesce(F.col("street").contains("PO BOX"), F.lit(False)).alias("box"),
                    F.coalesce("second_day", F.lit(False)).alias("second_day"),
                    F.coalesce("expedited", F.lit(False)).alias("expedited")))


def _matches(rule_col: str, value: Column) -> Column:
    return F.col(rule_col).isNull() | (F.col(rule_col) == value)


def shipping_candidates(tables: ErpTables) -> DataFrame:
    """Allowed services per order, ranked, with the full delivery method name."""
    facts = order_shipping_facts(tables)
    rule_tab = F.broadcast(service_rules(tables.spark))
    in_zone = (F.when(F.col("zone") == "second_day", F.col("second_day"))
               .when(F.col("zone") == "expedited", F.col("expedited")))
    joined = facts.join(rule_tab, "level").where(
        _matches("r_chemical", F.col("chemical")) & _matches("r_heavy", F.col("heavy"))
        & _matches("r_box", F.col("box")) & (F.col("r_in_zone").isNull() | (F.col("r_in_zone") == in_zone)))
    signed = F.col("threshold").isNotNull() & (F.col("total") >= F.col("threshold"))
    name = F.concat(F.lit(rules.SERVICE_PREFIX), F.col("service"),
                    F.when(signed, F.lit(rules.SIGNATURE_SUFFIX)).otherwise(F.lit("")))
    return joined.select("order_id", F.col("rank").cast("int"), name.alias("delivery_name"))


def half_parcel(tables: ErpTables) -> DataFrame:
    """Size, weight and destination of half of each quoted order's goods."""
    quoted = tables.delivery_prices.select(F.col("sale_id").alias("order_id")).distinct()
    variants = _template_of_variant(tables.product_template)
    goods = (tables.sale_order_line.where(not_true(F.col("is_delivery")))
             .select("order_id", "product_id", "product_uom_qty")
             .join(quoted, "order_id", "left_semi")
             .join(variants, "product_id", "left"))
    zero = F.lit(0)
    per_order = goods.groupBy("order_id").agg(
        F.count("*").alias("n"), F.first("product_uom_qty").alias("q1"),
        F.bool_or(F.col("weight").isNull() | (F.col("weight") <= 0)).alias("bad_weight"),
        F.max(F.coalesce("x_length", zero)).alias("length"),
        F.max(F.when(F.col("x_height").isNotNull(), F.col("x_width"))).alias("width"),
        F.sum(F.coalesce("x_height", zero)).alias("height"),
        F.sum(F.col("weight") * F.ceil(F.col("product_uom_qty") / 2)).alias("weight"))
    can = ~(F.col("bad_weight") | ((F.col("n") == 1) & (F.col("q1") == 1)))
    orders = tables.sale_order.select(F.col("id").alias("order_id"), "partner_id")
    partners = tables.res_partner.select(F.col("id").alias("partner_id"), "zip", "state_id", "country_id")
    states = tables.res_country_state.select(F.col("id").alias("state_id"), F.col("code").alias("state_code"))
    dest = orders.join(partners, "partner_id", "left").join(F.broadcast(states), "state_id", "left")
    return per_order.join(dest, "order_id").select(
        "order_id", can.alias("can_halve"),
        F.when(can, F.col("length")).cast("decimal(14,3)").alias("length"),
        F.when(can, F.col("width")).cast("decimal(14,3)").alias("width"),
        F.when(can, F.col("height")).cast("decimal(24,3)").alias("height"),
        F.when(can, F.col("weight")).cast("decimal(24,3)").alias("weight"),
        "state_code", "zip",
        F.when(F.col("country_id") == rules.US_COUNTRY_ID, F.lit("US")).otherwise(F.lit("CA")).alias("country"))


def cheapest_rate(candidates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Lowest positive quote per order among its allowed services (ties: lowest id)."""
    q = quotes.where(F.col("delivery_price") > 0).select(
        F.col("sale_id").alias("order_id"), "delivery_name", F.col("id").alias("quote_id"), "delivery_price")
    allowed = q.join(candidates.select("order_id", "delivery_name").distinct(), ["order_id", "delivery_name"],
                     "left_semi")
    best = F.min_by(F.struct("quote_id", "delivery_name", "delivery_price"), F.struct("delivery_price", "quote_id"))
    return (allowed.groupBy("order_id").agg(best.alias("b"))
            .select("order_id", "b.quote_id", "b.delivery_name", "b.delivery_price"))


def shipping_decision(tables: ErpTables) -> DataFrame:
    """Per candidate order: no_rate, big_shipping, two_parcels or confirm.

    One pass over the candidates: each (order, service) meets its quotes
    (reduced to the cheapest positive one and the lowest-id one per service),
    then each order gathers its candidate services, at most two by the rule
    table, and decides from that small array.
    """
    cands = shipping_candidates(tables)
    quotes = tables.delivery_prices.select(F.col("sale_id").alias("order_id"), "delivery_name", "id",
                                           "delivery_price", "half_price")
    per_service = quotes.groupBy("order_id", "delivery_name").agg(
        F.min_by(F.struct(F.col("id").alias("quote_id"), F.col("delivery_price").alias("price")),
                 F.when(F.col("delivery_price") > 0, F.struct("delivery_price", "id"))).alias("best"),
        F.min_by("half_price", "id").alias("half_price"))
    options = cands.join(per_service, ["order_id", "delivery_name"], "left").select(
        "order_id", F.struct("rank", "delivery_name", F.col("best.quote_id").alias("quote_id"),
                             F.col("best.price").alias("price"), "half_price").alias("o"))
    per_order = options.groupBy("order_id").agg(
        F.min_by("o", F.when(F.col("o.quote_id").isNotNull(), F.struct("o.price", "o.quote_id"))).alias("q"),
        F.array_sort(F.collect_list("o")).alias("opts"))
    q = F.col("q")
    cheaper = F.filter("opts", lambda o: (o["half_price"] > 0) & (o["half_price"] * 2 < q["price"]))
    parcel = F.try_element_at(cheaper, F.lit(-1))
    halves = half_parcel(tables).select("order_id", "can_halve")
    paid = tables.sale_order.select(F.col("id").alias("order_id"),
                                    F.coalesce("x_customer_delivery_paid", F.lit(0)).alias("paid"))
    j = per_order.join(paid, "order_id", "left").join(halves, "order_id", "left")
    decision = (F.when(q["quote_id"].isNull(), F.lit("no_rate"))
                .when(q["price"] - F.col("paid") >= rules.BIG_SHIPPING_GAP, F.lit("big_shipping"))
                .when(is_true(F.col("can_halve")) & parcel["delivery_name"].isNotNull(), F.lit("two_parcels"))
                .otherwise(F.lit("confirm")))
    return j.select("order_id", decision.alias("decision"), q["delivery_name"].alias("service"),
                    q["price"].alias("price"), F.when(decision == "two_parcels", parcel["delivery_name"]).alias("parcel_service"),
                    F.when(decision == "two_parcels", parcel["half_price"] * 2).alias("parcel_price"))


def order_changes(decisions: DataFrame, orders: DataFrame) -> DataFrame:
    """What decisions change on orders that are not confirmed yet (id, state, x_reason, note): one that can ship is
    confirmed, others say why they wait. A NULL keeps the stored value."""
    open_ = orders.where(F.col("state").isin("draft", "sent")).select(F.col("id").alias("order_id"))
    decision = F.col("decision")
    advice = F.concat(F.lit("It is cheaper to send in two parcels using delivery "), F.col("parcel_service"),
                      F.lit(", the price will be "), F.col("parcel_price").cast("decimal(20,2)").cast("string"))
    return decisions.join(open_, "order_id").select(
        F.col("order_id").alias("id"), F.when(decision == "confirm", F.lit("sale")).alias("state"),
        F.when(decision == "big_shipping", decision).alias("x_reason"),
        F.when(decision == "two_parcels", advice).alias("note"))


def delivery_lines(decisions: DataFrame, tables: ErpTables, as_of: str | None = None) -> DataFrame:
    """The delivery lines to add to orders that are not confirmed yet: one for each order with a quote, for the
    service product without a code. An order's line has an id of its own, so one that is there already is not
    added again."""
    orders = tables.sale_order.where(F.col("state").isin("draft", "sent")).select(
        F.col("id").alias("order_id"), F.col("partner_id").alias("order_partner_id"))
    charge = tables.product_template.where((F.col("type") == "service") & F.col("default_code").isNull()).agg(
        F.min_by(first_variant(F.col("product_variant_ids")), "id").alias("product_id"))
    lines = (decisions.where(F.col("service").isNotNull()).join(orders, "order_id").join(F.broadcast(charge))
             .withColumn("id", hashed_id("delivery_line", "order_id")))
    return lines.join(tables.sale_order_line.select("id"), "id", "left_anti").select(
        "id", "order_id", "order_partner_id", "product_id", F.col("service").alias("name"), F.lit(True).alias("is_delivery"),
        F.col("price").alias("price_unit"), F.col("price").alias("price_total"), F.lit(1).alias("product_uom_qty"),
        F.lit(0).alias("customer_lead"), F.lit(as_of or rules.DEFAULT_AS_OF).cast("timestamp_ntz").alias("create_date"))


def rate_requests(tables: ErpTables) -> DataFrame:
    """One half-parcel quote request per (order, allowed service) of orders that can be halved."""
    halves = half_parcel(tables).where(F.col("can_halve"))
    return shipping_candidates(tables).join(halves, "order_id").select(
        "order_id", "delivery_name", "state_code", "zip", "country", F.col("weight").alias("weight_lb"),
        "length", "width", "height")


def rate_request_documents(requests: DataFrame, services: DataFrame) -> DataFrame:
    """Requests as quote documents: carrier, service, destination, pounds and inches."""
    with_codes = requests.join(services.select("delivery_name", "carrier_code", "service_code"), "delivery_name",
                               "left")
    doc = F.struct(
        F.col("carrier_code").alias("carrierCode"), F.col("service_code").alias("serviceCode"),
        F.lit("package").alias("packageCode"), F.col("state_code").alias("toState"),
        F.col("country").alias("toCountry"), F.col("zip").alias("toPostalCode"),
        F.struct(F.col("weight_lb").cast("double").alias("value"), F.lit("pounds").alias("units")).alias("weight"),
        F.struct(F.lit("inches").alias("units"), F.col("length").cast("double").alias("length"),
                 F.col("width").cast("double").alias("width"),
                 F.col("height").cast("double").alias("height")).alias("dimensions"))
    return with_codes.select("order_id", "delivery_name", F.to_json(doc).alias("request"))


def carrier_services(quotes: DataFrame) -> DataFrame:
    """Every delivery method name quoted, with its service, signature flag and
    the carrier and service codes a quote request needs (NULL when unknown)."""
    spark = quotes.sparkSession
    codes = spark.createDataFrame(CARRIER_SERVICES, "service string, carrier_code string, service_code string")
    prefix, suffix = len(rules.SERVICE_PREFIX), len(rules.SIGNATURE_SUFFIX)
    names = quotes.select("delivery_name").distinct().withColumn(
        "_body", F.when(F.col("delivery_name").startswith(rules.SERVICE_PREFIX),
                        F.expr(f"substring(delivery_name, {prefix + 1})")).otherwise(F.col("delivery_name")))
    signed = F.col("_body").endswith(rules.SIGNATURE_SUFFIX)
    service = F.when(signed, F.expr(f"substring(_body, 1, length(_body) - {suffix})")).otherwise(F.col("_body"))
    return (names.select("delivery_name", service.alias("service"), signed.alias("signature"))
            .join(F.broadcast(codes), "service", "left")
            .select("delivery_name", "service", "signature", "carrier_code", "service_code"))

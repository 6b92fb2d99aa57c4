"""Sales, restocking and catalog reports.

Every report aggregates as early as it can: order lines are summed per order
(or per product) before they meet the order, partner or state tables, so the
widest shuffle carries one partial sum per key and task instead of every line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsledger.functions import rules
from partsledger.functions.exprs import first_variant, is_true
from partsledger.operators.costing import free_stock, stock_by_location
from partsledger.sources.erp import ErpTables


def _as_of(as_of: str | dt.datetime | None) -> Column:
    return F.lit(as_of or rules.DEFAULT_AS_OF).cast("timestamp_ntz")


# ---------------------------------------------------------------- sales map

def sales_by_state(tables: ErpTables, excluded: tuple[str, ...] = rules.SALES_MAP_EXCLUDED_STATES) -> DataFrame:
    """Goods sales (lines with is_delivery false) per customer state name, of
    orders in any state, as a whole number. Exclusions compare case-sensitively."""
    per_order = (tables.sale_order_line.where(F.col("is_delivery") == F.lit(False))
                 .groupBy("order_id").agg(F.sum("price_total").alias("total")))
    orders = tables.sale_order.select(F.col("id").alias("order_id"), F.col("partner_id"))
    partners = tables.res_partner.select(F.col("id").alias("partner_id"), "state_id")
    states = tables.res_country_state.select(F.col("id").alias("state_id"), F.col("name").alias("NAME"))
    if excluded:
        states = states.where(~F.col("NAME").isin(list(excluded)))
    per_partner = per_order.join(orders, "order_id").groupBy("partner_id").agg(F.sum("total").alias("total"))
    joined = per_partner.join(partners, "partner_id").join(F.broadcast(states), "state_id")
    return (joined.groupBy("NAME").agg(F.sum("total").alias("total"))
            .select("NAME", F.round("total", 0).cast("bigint").alias("Sales")))


def state_sales_bands(sales: DataFrame, map_states: DataFrame, bands: int = rules.SALES_MAP_BANDS) -> DataFrame:
    """Bins each mapped state's sales into ``bands`` equal bands of 0..max.

    The maximum is taken over all sales rows before they are matched to the
    map. ``sales`` has one row per state name, so the global maximum is a
    window over a table bounded by the number of states.
    """
    with_max = sales.withColumn("_max", F.max("Sales").over(Window.partitionBy()))
    mapped = with_max.join(map_states.select("NAME").distinct(), "NAME", "left_semi")
    m, s = F.col("_max"), F.col("Sales")
    band = (F.when(m <= 0, F.lit(None))
            .when(s < 0, F.lit(0))
            .otherwise(F.least(F.floor(s * bands / m) + 1, F.lit(bands))))
    return mapped.select("NAME", "Sales", band.cast("int").alias("band"))


def us_map_states(states: DataFrame) -> DataFrame:
    return states.where(F.col("country_id") == rules.US_COUNTRY_ID).select(F.col("name").alias("NAME"))


# ---------------------------------------------------------------- restocking

def monthly_demand(lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """Units per product: the month before last, last month, this month onward."""
    m0 = F.date_trunc("month", _as_of(as_of))
    m1 = F.add_months(m0, -1).cast("timestamp_ntz")
    m2 = F.add_months(m0, -2).cast("timestamp_ntz")
    c = F.col("create_date")
    recent = lines.where(F.col("product_id").isNotNull() & (c >= m2))
    return recent.groupBy("product_id").agg(
        F.sum(F.when((c >= m2) & (c < m1), F.col("product_uom_qty"))).cast("decimal(24,3)").alias("two_months_ago"),
        F.sum(F.when((c >= m1) & (c < m0), F.col("product_uom_qty"))).cast("decimal(24,3)").alias("last_month"),
        F.sum(F.when(c >= m0, F.col("product_uom_qty"))).cast("decimal(24,3)").alias("this_month"))


def preferred_vendor(offers: DataFrame, partners: DataFrame) -> DataFrame:
    """Per template: the lowest-id offer marked exactly 'primary', else the lowest-id offer."""
    offer = F.struct(F.col("id").alias("offer_id"), F.col("name").alias("vendor_id"), F.col("price"))
    primary_id = F.when(F.col("x_vendor_status") == "primary", F.col("id"))
    chosen = offers.groupBy("product_tmpl_id").agg(
        F.coalesce(F.min_by(offer, primary_id), F.min_by(offer, F.col("id"))).alias("o"))
    names = partners.select(F.col("id").alias("vendor_id"), F.col("name").alias("vendor_name"))
    return (chosen.select("product_tmpl_id", "o.offer_id", "o.vendor_id", "o.price")
            .join(names, "vendor_id", "left")
            .select("product_tmpl_id", "offer_id", "vendor_id", "vendor_name", "price"))


def vendor_catalog(templates: DataFrame, offers: DataFrame) -> DataFrame:
    """Every offer of an active template, with the template's code and weight."""
    active = templates.where(F.col("active") == F.lit(True)).select(
        F.col("id").alias("product_tmpl_id"), "default_code", "weight", "weight_uom_name")
    return offers.join(active, "product_tmpl_id").select(
        F.col("id").alias("offer_id"), "product_tmpl_id", "default_code", F.col("name").alias("vendor_id"),
        "min_qty", "price", "weight", "weight_uom_name")


def restock_candidates(templates: DataFrame, company: int = rules.STOCK_COMPANY,
                       route: int = rules.BUY_ROUTE) -> DataFrame:
    """Active templates of the company with a code whose routes include buying."""
    kept = templates.where(
        (F.col("active") == F.lit(True)) & (F.col("company_id") == company) & F.col("default_code").isNotNull()
        & F.coalesce(F.array_contains("route_ids", F.lit(route)), F.lit(False)))
    return kept.select(F.col("id").alias("product_tmpl_id"), "default_code", "x_brand_short", "x_part_number",
                       "purchased_product_qty", first_variant(F.col("product_variant_ids")).alias("product_id"))


def last_active_orderpoint(templates: DataFrame) -> DataFrame:
    """Per template, the last active reorder rule in list order (none: no row)."""
    active = F.filter("orderpoints", lambda op: op["active"] == F.lit(True))
    return (templates.select(F.col("id").alias("product_tmpl_id"), F.try_element_at(active, F.lit(-1)).alias("op"))
            .where(F.col("op").isNotNull())
            .select("product_tmpl_id", "op.name", "op.product_min_qty", "op.product_max_qty", "op.qty_multiple"))


PURCHASE_REPORT_HEADERS = (
    "Vendor", "Brand", "Internal Reference", "Partnumber", "Free to use", "On Open Purchase Orders",
    "Minimum Quantity", "Maximum Quantity", "Qty Multiple", "Cost of Item", "2 months ago Sales",
    "1 month ago Sales", "Current Month sales", "Last years next months total", "Last years 2 months ahead sales",
    "Location")


def purchase_report(tables: ErpTables, as_of: str | None = None) -> DataFrame:
    """The restocking report: one row per stock row (quant) of each candidate
    product, with vendor, reorder rule, open purchases, cost and recent demand.

    No active rule gives zeros; no offer gives vendor '' and cost 0; the two
    prior-year columns are blank. Products without stock rows are absent.
    """
    cands = restock_candidates(tables.product_template)
    rule = last_active_orderpoint(tables.product_template).drop("name")
    vendor = preferred_vendor(tables.product_supplierinfo, tables.res_partner) \
        .select("product_tmpl_id", "vendor_name", "price")
    demand = monthly_demand(tables.sale_order_line, as_of)
    stock = stock_by_location(tables.stock_quant).select("product_id", "location_id", "available")
    zero = F.lit(0.0)
    report = (cands.join(stock, "product_id")
              .join(rule, "product_tmpl_id", "left")
              .join(vendor, "product_tmpl_id", "left")
              .join(demand, "product_id", "left"))
    return report.select(
        F.coalesce("vendor_name", F.lit("")).alias("Vendor"),
        F.col("x_brand_short").alias("Brand"),
        F.col("default_code").alias("Internal Reference"),
        F.col("x_part_number").alias("Partnumber"),
        F.col("available").alias("Free to use"),
        F.col("purchased_product_qty").alias("On Open Purchase Orders"),
        F.coalesce("product_min_qty", zero).alias("Minimum Quantity"),
        F.coalesce("product_max_qty", zero).alias("Maximum Quantity"),
        F.coalesce("qty_multiple", zero).alias("Qty Multiple"),
        F.coalesce("price", F.lit(0).cast("decimal(18,4)")).alias("Cost of Item"),
        F.col("two_months_ago").alias("2 months ago Sales"),
        F.col("last_month").alias("1 month ago Sales"),
        F.col("this_month").alias("Current Month sales"),
        F.lit(None).cast("string").alias("Last years next months total"),
        F.lit(None).cast("string").alias("Last years 2 months ahead sales"),
        F.col("location_id").alias("Location"))


def reorder_alerts(templates: DataFrame, quants: DataFrame) -> DataFrame:
    """Templates whose first variant's free stock is below the last active rule's minimum."""
    rule = last_active_orderpoint(templates)
    first = templates.select(F.col("id").alias("product_tmpl_id"),
                             first_variant(F.col("product_variant_ids")).alias("product_id"))
    free = free_stock(quants)
    joined = rule.join(first, "product_tmpl_id").join(free, "product_id", "left") \
        .withColumn("free", F.coalesce("free", F.lit(0).cast("decimal(24,3)")))
    return joined.where(F.col("free") < F.col("product_min_qty")).select(
        "product_tmpl_id", "free", "product_min_qty", "product_max_qty", "qty_multiple")


def purchase_proposals(tables: ErpTables) -> DataFrame:
    """What to buy, and from whom, to refill restocking candidates below their reorder minimum.

    Stock is what is free plus what confirmed purchases still owe. The quantity is the smallest
    multiple of the rule's order multiple that lifts stock to the maximum.
    """
    owed = (tables.purchase_order_line.where((F.col("state") == "purchase") & (F.col("product_uom_qty") > F.col("qty_received")))
            .groupBy("product_id").agg(F.sum(F.col("product_uom_qty") - F.col("qty_received")).alias("owed")))
    none = F.lit(0).cast("decimal(24,3)")
    stocked = (restock_candidates(tables.product_template).select("product_tmpl_id", "product_id")
               .join(last_active_orderpoint(tables.product_template).drop("name"), "product_tmpl_id")
               .join(free_stock(tables.stock_quant), "product_id", "left").join(owed, "product_id", "left")
               .withColumn("stock", (F.coalesce("free", none) + F.coalesce("owed", none)).cast("decimal(25,3)"))
               .where(F.col("stock") < F.col("product_min_qty")))
    # In thousandths, so that the division into multiples is exact.
    sized = (stocked.withColumn("need", F.expr("cast((cast(product_max_qty as decimal(25,3)) - stock) * 1000 as bigint)"))
             .withColumn("step", F.expr("cast(round(if(qty_multiple > 0, qty_multiple, 1) * 1000) as bigint)"))
             .withColumn("quantity", F.expr("(need + step - 1) div step * step / 1000BD").cast("decimal(18,3)"))
             .where("need > 0 and quantity > 0"))
    vendor = preferred_vendor(tables.product_supplierinfo, tables.res_partner).select("product_tmpl_id", "vendor_id", "price")
    return sized.join(vendor, "product_tmpl_id", "left").select(
        "product_tmpl_id", "vendor_id", "stock", "quantity", "price",
        F.round(F.col("quantity") * F.col("price"), 2).cast("decimal(28,2)").alias("amount"))


def dead_stock(templates: DataFrame, quants: DataFrame, lines: DataFrame, as_of: str | None = None,
               days: int = 90) -> DataFrame:
    """Templates with free stock (first variant) and no sale of any variant in the last ``days`` days."""
    at = _as_of(as_of)
    variants = templates.select(F.col("id").alias("product_tmpl_id"),
                                F.explode("product_variant_ids").alias("product_id"))
    sales = (lines.where(F.col("product_id").isNotNull() & (F.col("create_date") < at))
             .groupBy("product_id").agg(F.max("create_date").alias("last_sale"))
             .join(variants, "product_id")
             .groupBy("product_tmpl_id").agg(F.max("last_sale").alias("last_sale")))
    first = templates.select(F.col("id").alias("product_tmpl_id"),
                             first_variant(F.col("product_variant_ids")).alias("product_id"))
    stocked = first.join(free_stock(quants), "product_id").where(F.col("free") > 0)
    since = at - F.expr(f"INTERVAL {int(days)} DAYS")
    return (stocked.join(sales, "product_tmpl_id", "left")
            .where(F.col("last_sale").isNull() | (F.col("last_sale") < since))
            .select("product_tmpl_id", "free", "last_sale"))


def brand_aliases(templates: DataFrame, name: str | None = None) -> DataFrame:
    """Per brand: its short name followed by the other brand prefixes its
    products' codes are written with (``<prefix>-<part number>``), sorted.

    ``name`` keeps one brand, matched exactly on its short name.
    """
    t = templates.where(F.col("x_brand").isNotNull())
    suffix = F.concat(F.lit("-"), F.col("x_part_number"))
    prefix = F.when(F.col("default_code").endswith(suffix),
                    F.expr("substring(default_code, 1, length(default_code) - length(x_part_number) - 1)"))
    per_brand = t.groupBy("x_brand").agg(
        F.min("x_brand_short").alias("short_name"),
        F.collect_set(prefix).alias("_prefixes"))
    aliases = F.array_sort(F.filter("_prefixes", lambda p: (p != F.col("short_name")) & (p != F.lit(""))))
    out = per_brand.select(F.col("x_brand").alias("brand_id"), "short_name",
                           F.array_prepend(aliases, F.col("short_name")).alias("names"))
    if name is not None:
        out = out.where(F.col("short_name") == name)
    return out


# ---------------------------------------------------------------- sales analytics

def top_products_by_revenue(tables: ErpTables, k: int = 10, start: str | None = None,
                            end: str | None = None) -> DataFrame:
    """Top ``k`` products per marketplace by goods revenue of orders not cancelled."""
    orders = tables.sale_order.where(F.col("state") != "cancel")
    if start:
        orders = orders.where(F.col("date_order") >= F.lit(start).cast("timestamp_ntz"))
    if end:
        orders = orders.where(F.col("date_order") < F.lit(end).cast("timestamp_ntz"))
    orders = orders.select(F.col("id").alias("order_id"), F.col("x_marketplace_name").alias("marketplace"))
    per_order = (tables.sale_order_line
                 .where((F.col("is_delivery") == F.lit(False)) & F.col("product_id").isNotNull())
                 .groupBy("order_id", "product_id").agg(F.sum("price_total").alias("revenue")))
    revenue = (per_order.join(orders, "order_id")
               .groupBy("marketplace", "product_id").agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
    ranked = Window.partitionBy("marketplace").orderBy(F.col("revenue").desc(), F.col("product_id"))
    return (revenue.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("marketplace", F.col("rank").cast("int"), "product_id", "revenue"))


def repeat_customers(orders: DataFrame) -> DataFrame:
    """Distinct customers and repeat buyers (two or more orders) per marketplace."""
    per_customer = (orders.where(F.col("state") != "cancel")
                    .groupBy(F.col("x_marketplace_name").alias("marketplace"), "partner_id")
                    .agg(F.count("*").alias("n")))
    return (per_customer.groupBy("marketplace").agg(
        F.count("*").alias("customers"), F.count(F.when(F.col("n") >= 2, True)).alias("repeaters"))
        .withColumn("share", F.col("repeaters") / F.col("customers")))


def approx_customer_reach(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers (HyperLogLog++) and exact order count per marketplace and month."""
    return orders.groupBy(
        F.col("x_marketplace_name").alias("marketplace"),
        F.to_date(F.date_trunc("month", "date_order")).alias("month")).agg(
        F.approx_count_distinct("partner_id", rsd).cast("double").alias("customers"),
        F.count("*").alias("orders"))


def order_value_quantiles(tables: ErpTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order goods value per marketplace."""
    values = (tables.sale_order_line.where(F.col("is_delivery") == F.lit(False))
              .groupBy("order_id").agg(F.sum("price_total").alias("value")))
    orders = tables.sale_order.select(F.col("id").alias("order_id"), F.col("x_marketplace_name").alias("marketplace"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (values.join(orders, "order_id").groupBy("marketplace")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("marketplace", "n", *[F.col("q")[i].cast("decimal(28,2)").alias(n)
                                          for i, n in enumerate(("p50", "p90", "p99"))]))


def demand_forecast(lines: DataFrame, templates: DataFrame, as_of: str | None = None,
                    history_months: int = 6) -> DataFrame:
    """Next month's unit demand per template from its last ``history_months`` full months.

    Units are summed per variant and month, rolled up to the template, and a
    least-squares line over the month index (missing months count 0) is
    extended over the running month to the next; the forecast is never below 0. The plain
    average of the same months is given beside it.
    """
    m0 = F.date_trunc("month", _as_of(as_of))
    start = F.add_months(m0, -history_months).cast("timestamp_ntz")
    variants = templates.select(F.col("id").alias("product_tmpl_id"),
                                F.explode("product_variant_ids").alias("product_id"))
    monthly = (lines.where(F.col("product_id").isNotNull() & (F.col("create_date") >= start)
                           & (F.col("create_date") < m0))
               .groupBy("product_id", F.date_trunc("month", "create_date").alias("month"))
               .agg(F.sum("product_uom_qty").alias("units"))
               .join(variants, "product_id")
               .groupBy("product_tmpl_id", "month").agg(F.sum("units").cast("double").alias("units")))
    idx = F.months_between(F.col("month"), start).cast("int")
    months = F.lit(float(history_months))
    x_mean = F.lit((history_months - 1) / 2.0)
    sxx = F.lit(sum((i - (history_months - 1) / 2.0) ** 2 for i in range(history_months)))
    # Missing months are zeros: sums over present months give the full least-squares fit.
    fit = monthly.withColumn("x", idx).groupBy("product_tmpl_id").agg(
        F.sum("units").alias("sy"), F.sum(F.col("x") * F.col("units")).alias("sxy"))
    mean = F.col("sy") / months
    slope = (F.col("sxy") - x_mean * F.col("sy")) / sxx
    forecast = F.greatest(mean + slope * (F.lit(history_months + 1.0) - x_mean), F.lit(0.0))
    return fit.select("product_tmpl_id", F.round(mean, 3).alias("mean_units"), F.round(slope, 3).alias("trend"),
                      F.round(forecast, 3).alias("forecast_units"),
                      F.to_date(F.add_months(m0, 1)).alias("forecast_month"))


# ---------------------------------------------------------------- listings

def order_channel(marketplace: Column) -> Column:
    return (F.when(marketplace.isin(list(rules.AMAZON_MARKETPLACES)), F.lit("amazon"))
            .when(marketplace.isin(list(rules.WALMART_MARKETPLACES)), F.lit("walmart")))


def unlisted_skus(tables: ErpTables) -> DataFrame:
    """Goods lines of Amazon and Walmart orders whose SKU has no listing on that channel."""
    orders = (tables.sale_order.select(F.col("id").alias("order_id"),
                                       order_channel(F.col("x_marketplace_name")).alias("channel"))
              .where(F.col("channel").isNotNull()))
    lines = (tables.sale_order_line.where(~is_true(F.col("is_delivery")) & F.col("x_order_sku").isNotNull())
             .groupBy("order_id", "x_order_sku").agg(F.count("*").alias("lines"), F.sum("price_total").alias("revenue")))
    listed = tables.x_marketplace_sku.select("channel", F.col("x_name").alias("x_order_sku")).distinct()
    return (lines.join(orders, "order_id")
            .join(listed, ["channel", "x_order_sku"], "left_anti")
            .groupBy("channel", "x_order_sku")
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")))


def listing_fee_conflicts(listings: DataFrame) -> DataFrame:
    """SKUs listed more than once on a channel with different fees."""
    # collect_set keeps structs whose fields are NULL, so NULL compares as a value.
    grouped = listings.groupBy("channel", "x_name").agg(
        F.count("*").alias("rows"),
        F.size(F.collect_set(F.struct("x_fee", "x_fee_fba"))).alias("_pairs"),
        F.array_sort(F.collect_set("x_fee")).alias("fees"),
        F.min("id").alias("first_id"))
    return grouped.where(F.col("_pairs") >= 2).select("channel", "x_name", "rows", "fees", "first_id")


# ---------------------------------------------------------------- feed

def feed_arrival_lag(feed: DataFrame) -> DataFrame:
    """Documents, late documents (over 24 h) and the largest lag per store and order month."""
    from partsledger.functions.exprs import feed_timestamp

    docs = feed.select(F.col("advancedOptions.storeId").alias("store_id"),
                       feed_timestamp(F.col("orderDate")).alias("order_date"), "received_at") \
        .where(F.col("order_date").isNotNull())
    lag_micros = F.expr("timestampdiff(MICROSECOND, order_date, received_at)")
    return docs.groupBy("store_id", F.to_date(F.date_trunc("month", "order_date")).alias("month")).agg(
        F.count("*").alias("documents"),
        F.count(F.when(lag_micros > 24 * 3600 * 1_000_000, True)).alias("late"),
        F.max(lag_micros / 3.6e9).alias("max_lag_hours"))

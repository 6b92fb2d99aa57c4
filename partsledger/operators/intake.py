"""Order intake: from redelivered, nested feed documents to ERP customers,
orders and lines.

The feed redelivers orders, as exact copies or as later revisions, so every
step works on the latest revision of each order. Items are exploded once
(with their position) and parsed with the SKU grammar; product, state and
stock lookups are equi-joins against one-row-per-key lookup tables, so an
order line never multiplies and a hot SKU only meets one lookup row.

Orders that cannot be created (ambiguous product, an item without units, a
number too large for its column, an unknown country or state) are rejected
whole with their reasons; held or short orders are still created.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsledger.functions import rules
from partsledger.functions.exprs import blank_to_null, feed_timestamp, first_variant, is_true
from partsledger.functions.skus import SKU_FIELDS, sku_struct, with_sku_parts
from partsledger.operators.costing import free_stock
from partsledger.operators.quarantine import OUT_OF_RANGE, quarantine_orders, rejected_orders, too_wide
from partsledger.session import materialize
from partsledger.sources.erp import ErpTables

HOLD_ADDRESS = "Address validation failed"
MONEY = "decimal(18,2)"


# ---------------------------------------------------------------- feed documents

def feed_awaiting_shipment(feed: DataFrame, stores: tuple[int, ...] = rules.FEED_STORES) -> DataFrame:
    """Documents awaiting shipment in the given stores; copies stay separate rows."""
    kept = feed.where((F.col("orderStatus") == "awaiting_shipment")
                      & F.col("advancedOptions.storeId").isin(list(stores)))
    return kept.select("orderId", "orderNumber", F.col("advancedOptions.storeId").alias("store_id"),
                       feed_timestamp(F.col("orderDate")).alias("order_date"),
                       F.size("items").cast("int").alias("item_count"))


def revision_order(feed: DataFrame) -> Column:
    """Ordering of revisions of one order, the one that counts first: latest modifyDate, then latest
    received_at, most filled fields, lowest orderNumber and lowest orderStatus."""
    def age(at: Column) -> Column:
        return F.coalesce(F.timestamp_diff("MICROSECOND", at, F.lit("2200-01-01").cast("timestamp_ntz")),
                          F.lit((1 << 63) - 1))

    missing = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in feed.columns)
    return F.struct(age(feed_timestamp(F.col("modifyDate"))).alias("m"), age(F.col("received_at")).alias("r"),
                    missing.alias("f"), F.col("orderNumber").alias("n"), F.col("orderStatus").alias("s"))


def latest_documents(feed: DataFrame) -> DataFrame:
    """The latest revision of each orderId (see ``revision_order``), with
    ``modify_date`` parsed and ``copies`` counted.

    A min_by aggregate, so redelivered copies combine map-side.
    """
    doc_cols = list(feed.columns)
    order = revision_order(feed)
    latest = feed.groupBy("orderId").agg(
        F.min_by(F.struct(*[F.col(c) for c in doc_cols if c != "orderId"]), order).alias("d"),
        F.count("*").cast("int").alias("copies"))
    return latest.select("orderId", "d.*", "copies").withColumn("modify_date", feed_timestamp(F.col("modifyDate")))


def feed_latest_revision(feed: DataFrame) -> DataFrame:
    return latest_documents(feed).select("orderId", "orderNumber", "orderStatus", "modify_date", "received_at",
                                         "copies")


def feed_items(docs: DataFrame) -> DataFrame:
    """One row per item of each document, by 0-based position, with the parsed SKU."""
    if "parsed_items" in docs.columns:
        return docs.select("orderId", F.inline("parsed_items"))
    items = docs.select("orderId", F.posexplode("items").alias("item_index", "item"))
    flat = items.select("orderId", F.col("item_index").cast("int"), "item.lineItemKey", "item.sku", "item.name",
                        "item.quantity", "item.unitPrice")
    return with_sku_parts(flat, "sku")


def with_parsed_items(docs: DataFrame) -> DataFrame:
    """Adds ``parsed_items``: each item with its 0-based position and parsed SKU."""
    def parse(item: Column, i: Column) -> Column:
        sku = sku_struct(item["sku"])
        return F.struct(i.cast("int").alias("item_index"), item["lineItemKey"].alias("lineItemKey"),
                        item["sku"].alias("sku"), item["name"].alias("name"), item["quantity"].alias("quantity"),
                        item["unitPrice"].alias("unitPrice"), *[sku[f].alias(f) for f in SKU_FIELDS])
    return docs.withColumn("parsed_items", F.transform(F.coalesce("items", F.array()), parse))


def candidate_documents(feed: DataFrame, stores: tuple[int, ...] = rules.FEED_STORES,
                        denylist: tuple[str, ...] = ()) -> DataFrame:
    """Latest revisions awaiting shipment in the given stores, with an email,
    not on the order-number denylist."""
    docs = latest_documents(feed)
    docs = docs.where((F.col("orderStatus") == "awaiting_shipment")
                      & F.col("advancedOptions.storeId").isin(list(stores))
                      & F.col("customerEmail").isNotNull())
    if denylist:
        docs = docs.where(~F.col("orderNumber").isin(list(denylist)))
    return docs


def taken_up(suppliers: tuple[str, ...] = rules.WAREHOUSE_SUPPLIERS) -> Column:
    """Whether a document with ``parsed_items`` has a warehouse-supplied item, or
    a PS5 item and no tags."""
    untagged = F.col("tagIds").isNull()
    return F.exists("parsed_items", lambda i: i["valid"] & (
        F.coalesce(i["supplier"].isin(list(suppliers)), F.lit(False))
        | (F.coalesce(i["version"] == "PS5", F.lit(False)) & untagged)))


def eligible_documents(feed: DataFrame, stores: tuple[int, ...] = rules.FEED_STORES,
                       suppliers: tuple[str, ...] = rules.WAREHOUSE_SUPPLIERS,
                       denylist: tuple[str, ...] = ()) -> DataFrame:
    """Latest revisions awaiting shipment that this importer takes, with ``parsed_items``."""
    return with_parsed_items(candidate_documents(feed, stores, denylist)).where(taken_up(suppliers))


def eligible_orders(feed: DataFrame, stores: tuple[int, ...] = rules.FEED_STORES,
                    suppliers: tuple[str, ...] = rules.WAREHOUSE_SUPPLIERS,
                    denylist: tuple[str, ...] = ()) -> DataFrame:
    """Latest revisions awaiting shipment that this importer takes: an item
    supplied from the warehouse, or a PS5 item on an order without tags."""
    return eligible_documents(feed, stores, suppliers, denylist).select("orderId", "orderNumber", "received_at")


def new_documents(eligible: DataFrame, orders: DataFrame) -> DataFrame:
    """Eligible documents whose order number is not stored yet, one per number
    (earliest received_at of its latest revision, then lowest orderId)."""
    stored = orders.where(F.col("x_marketplace_id").isNotNull()) \
        .select(F.col("x_marketplace_id").alias("orderNumber")).distinct()
    fresh = eligible.join(stored, "orderNumber", "left_anti")
    first = F.min_by(F.struct(*eligible.columns), F.struct("received_at", "orderId"))
    return fresh.groupBy("orderNumber").agg(first.alias("d")).select("d.*")


def new_orders(eligible: DataFrame, orders: DataFrame) -> DataFrame:
    """orderId and orderNumber of the new ones among eligible orders."""
    return new_documents(eligible, orders).select("orderId", "orderNumber")


def supported(versions: tuple[str, ...] = rules.SUPPORTED_VERSIONS) -> Column:
    """Whether a document's parsable items are all of supported versions and it
    carries no tags (an empty tag list counts as tags)."""
    tagged = F.col("tagIds").isNotNull()
    return ~F.exists("parsed_items", lambda i: i["valid"] & (
        tagged | ~F.coalesce(i["version"].isin(list(versions)), F.lit(False))))


def supported_documents(feed: DataFrame, orders: DataFrame, stores: tuple[int, ...] = rules.FEED_STORES,
                        suppliers: tuple[str, ...] = rules.WAREHOUSE_SUPPLIERS,
                        denylist: tuple[str, ...] = ()) -> DataFrame:
    """The documents that intake turns into orders, with ``parsed_items``."""
    return new_documents(eligible_documents(feed, stores, suppliers, denylist), orders).where(supported())


# ---------------------------------------------------------------- customers and states

def country_id(code: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in rules.COUNTRY_IDS.items() for x in kv])
    return F.try_element_at(mapping, code).cast("bigint")


def state_match_keys(states: DataFrame) -> DataFrame:
    """Every key a free-text state can match a state row with: the lower-cased
    two-character prefixes of its code, and every lower-cased substring (longer
    than two characters) of its name. The table grows with the state table
    only, never with the orders, so it is broadcast."""
    code_keys = states.select("id", "country_id", F.lower(F.substring("code", 1, 2)).alias("key"),
                              F.lit(2).alias("kind"),
                              (F.lower("code") == F.lower(F.substring("code", 1, 2))).alias("exact"))
    name = F.lower(F.col("name"))
    n = F.length("name")
    starts = F.sequence(F.lit(1), n)
    subs = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(3), n - i + 1), lambda ln: F.substring(name, i, ln))))
    name_keys = (states.select("id", "country_id", F.explode(F.array_distinct(subs)).alias("key"), name.alias("_n"))
                 .select("id", "country_id", "key", F.lit(3).alias("kind"), (F.col("key") == F.col("_n")).alias("exact")))
    return code_keys.where(F.length("key") == 2).unionByName(name_keys)


def resolve_states(docs: DataFrame, states: DataFrame) -> DataFrame:
    """orderId -> state_id of its ship-to state within its country.

    Two characters match a code prefix, longer text a substring of the name,
    ignoring case; an exact match wins, then the lowest id. NULL when nothing
    matches or the text is shorter than two characters."""
    t = F.lower(F.replace(F.col("shipTo.state"), F.lit("."), F.lit("")))
    wanted = docs.select("orderId", t.alias("key"), country_id(F.col("shipTo.country")).alias("country_id"))
    wanted = wanted.withColumn("kind", F.when(F.length("key") == 2, 2).when(F.length("key") > 2, 3))
    keys = F.broadcast(state_match_keys(states))
    return (wanted.join(keys, ["country_id", "key", "kind"], "left")
            .groupBy("orderId").agg(F.min_by("id", F.struct((~F.col("exact")).alias("e"), F.col("id"))).alias("state_id")))


def clean_phone(phone: Column) -> Column:
    head = F.split_part(phone, F.lit(" ext."), F.lit(1))
    return F.replace(F.replace(F.replace(head, F.lit("+1"), F.lit("")), F.lit("-"), F.lit("")), F.lit(" "), F.lit(""))


def normalize_customers(docs: DataFrame, states: DataFrame) -> DataFrame:
    """One cleaned contact per order from the ship-to address."""
    s = F.col("shipTo")
    base = docs.select(
        "orderId", s.getField("name").alias("name"), F.col("customerEmail").alias("email"),
        clean_phone(s.getField("phone")).alias("phone"),
        blank_to_null(s.getField("street1")).alias("street"), blank_to_null(s.getField("street2")).alias("street2"),
        s.getField("city").alias("city"), F.split_part(s.getField("postalCode"), F.lit("-"), F.lit(1)).alias("zip"),
        country_id(s.getField("country")).alias("country_id"))
    return base.join(resolve_states(docs, states), "orderId", "left")


# ---------------------------------------------------------------- headers

def service_level(requested: Column) -> Column:
    return (F.when(requested.isNull() | (requested == "None"), F.lit(None).cast("string"))
            .when(requested.contains("Econ") | requested.contains("Std"), F.lit("Standard"))
            .when(requested.contains("Exp"), F.lit("Expedited"))
            .when(requested.contains("Second"), F.lit("SecondDay"))
            .otherwise(F.lit("Standard")))


def store_name(store_id: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in rules.STORE_MARKETPLACES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, store_id), F.lit(rules.UNKNOWN_STORE_MARKETPLACE))


def order_headers(docs: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """ERP header fields of each order."""
    at = F.lit(as_of or rules.DEFAULT_AS_OF).cast("timestamp_ntz")
    ship_by = F.col("shipByDate")
    commitment = F.when(ship_by.isNull() | (ship_by == "None"), at + F.expr("INTERVAL 2 DAYS")) \
        .otherwise(feed_timestamp(ship_by))
    return docs.select(
        "orderId", F.col("orderNumber").alias("x_marketplace_id"),
        F.concat(store_name(F.col("advancedOptions.storeId")), F.lit(" "), F.col("shipTo.country")).alias("marketplace"),
        feed_timestamp(F.col("orderDate")).alias("date_order"),
        commitment.alias("commitment_date"),
        service_level(F.col("requestedShippingService")).alias("service"),
        F.col("shippingAmount").alias("paid"),
        (F.col("orderTotal") >= rules.SIGNATURE_TOTAL).alias("signature"))


# ---------------------------------------------------------------- products

def product_lookups(templates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(by code, by substitute part number) lookups over active templates, one
    row per key with the number of templates it names."""
    active = templates.where(F.col("active") == F.lit(True)).select(
        "id", "default_code", "x_sub_part_numbers", first_variant(F.col("product_variant_ids")).alias("variant"))
    winner = F.min_by(F.struct(F.col("id").alias("tmpl"), F.col("variant")), F.col("id"))
    by_code = (active.where(F.col("default_code").isNotNull()).groupBy(F.col("default_code").alias("key"))
               .agg(F.count("*").alias("code_n"), winner.alias("code_hit")))
    subs = active.select("id", "variant", F.explode(F.array_distinct("x_sub_part_numbers")).alias("key"))
    by_sub = (subs.where(F.col("key").isNotNull()).groupBy("key")
              .agg(F.count("*").alias("sub_n"), winner.alias("sub_hit")))
    return by_code, by_sub


def alias_codes(brands: DataFrame, aliases: DataFrame) -> DataFrame:
    """(brand, brand_code): per alias the short code of its brand; of several entries the first counts."""
    known = brands.select(F.col("id").alias("x_brand"), "x_short_name")
    return (aliases.join(known, "x_brand").groupBy(F.col("x_name").alias("brand"))
            .agg(F.min_by("x_short_name", "id").alias("brand_code")))


def resolve_items(items: DataFrame, templates: DataFrame, brands: DataFrame, aliases: DataFrame) -> DataFrame:
    """Adds product_tmpl_id, product_id, method and ``ambiguous`` to parsed items.

    An item's key is its brand and part; where no product has that code and the brand is an alias, the
    brand's own short code takes its place. The key names a product by code, else by substitute.
    """
    by_code, by_sub = product_lookups(templates)
    own = F.when(F.col("valid"), F.concat_ws("-", "brand", "part"))
    other = F.when(F.col("own_n").isNull() & F.col("valid"), F.concat("brand_code", F.lit("-"), "part"))
    keyed = (items.withColumn("own", own)
             .join(by_code.select(F.col("key").alias("own"), F.col("code_n").alias("own_n")), "own", "left")
             .join(alias_codes(brands, aliases), "brand", "left")
             .withColumn("other", other).withColumn("key", F.coalesce("other", "own")))
    joined = keyed.join(by_code, "key", "left").join(by_sub, "key", "left")
    code_ok = F.coalesce(F.col("code_n") == 1, F.lit(False))
    sub_ok = ~code_ok & F.coalesce(F.col("sub_n") == 1, F.lit(False))
    hit = F.when(code_ok, F.col("code_hit")).when(sub_ok, F.col("sub_hit"))
    return joined.select(
        *items.columns, "key",
        hit.tmpl.alias("product_tmpl_id"), hit.variant.alias("product_id"),
        F.when(code_ok, F.when(F.col("other").isNull(), "code").otherwise("alias"))
        .when(sub_ok, "substitute").alias("method"),
        (~code_ok & F.coalesce(F.col("sub_n") > 1, F.lit(False))).alias("ambiguous"))


def lead_days(order_date: Column, ship_by: Column) -> Column:
    seconds = F.timestamp_diff("SECOND", order_date, ship_by)
    return F.floor(seconds / F.lit(86400)).cast("int")


def item_lines(resolved: DataFrame, docs: DataFrame) -> DataFrame:
    """Lines of resolved items: units, unit price, total, lead days, route, item key.

    ``too_large`` marks a line with a number that does not fit its column; that number is NULL."""
    hdr = docs.select("orderId", feed_timestamp(F.col("orderDate")).alias("_od"),
                      F.when(F.col("shipByDate") != "None", feed_timestamp(F.col("shipByDate"))).alias("_sd"),
                      F.concat(store_name(F.col("advancedOptions.storeId")), F.lit(" "),
                               F.col("shipTo.country")).alias("_marketplace"))
    wide_units = F.col("case_qty").cast("bigint") * F.col("quantity")
    units = wide_units.try_cast("int")
    price = F.round(F.round(F.try_divide(F.col("unitPrice"), units), 2) * F.col("quantity"), 2)
    total = F.round(price.try_cast(MONEY) * units, 2)
    lines = resolved.where(F.col("product_id").isNotNull()).join(hdr, "orderId")
    return lines.select(
        "orderId", "item_index", "product_tmpl_id", "product_id", units.alias("units"),
        price.try_cast(MONEY).alias("price_unit"), total.try_cast(MONEY).alias("price_total"),
        (too_wide(wide_units, "int") | too_wide(price, MONEY) | too_wide(total, MONEY)).alias("too_large"),
        lead_days(F.col("_od"), F.col("_sd")).alias("lead_days"),
        F.lit(rules.WAREHOUSE_ROUTE).cast("bigint").alias("route_id"),
        F.when(F.col("_marketplace").startswith("Amazon"), F.col("lineItemKey")).alias("line_item_key"),
        "part")


# ---------------------------------------------------------------- holds, stock, profile

def order_holds(docs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Hold flag, post-office-box flag and note per order."""
    unresolved = resolved.where(F.col("product_id").isNull())
    text = F.concat(F.coalesce(F.col("sku"), F.lit("None")), F.lit(" Quantity in order "),
                    F.col("quantity").cast("string"), F.lit(" Total price for product "),
                    (F.col("unitPrice") * F.col("quantity")).cast("decimal(38,2)").cast("string"), F.lit(" "))
    missing = (unresolved.groupBy("orderId")
               .agg(F.array_sort(F.collect_list(F.struct("item_index", text.alias("t")))).alias("_m"))
               .select("orderId", F.array_join(F.transform("_m", lambda m: m["t"]), "").alias("missing")))
    s = F.col("shipTo")
    phone = s.getField("phone")
    bad_phone = F.coalesce(phone.rlike(r"^[0-9]+$") & (F.length(phone) < 10), F.lit(False))
    address_failed = F.coalesce(s.getField("addressVerified") == HOLD_ADDRESS, F.lit(False))
    po_box = F.coalesce(s.getField("street1").contains("PO BOX"), F.lit(False))
    base = docs.select("orderId", bad_phone.alias("bad_phone"), address_failed.alias("address_failed"),
                       po_box.alias("po_box")).join(missing, "orderId", "left")
    has_missing = F.col("missing").isNotNull()
    held = has_missing | F.col("address_failed") | F.col("bad_phone")
    note = (F.when(has_missing, F.concat(F.lit("Order not found products: "), F.col("missing")))
            .when(held, F.concat(F.lit(HOLD_ADDRESS), F.when(F.col("bad_phone"), F.lit(", invalid phone"))
                                 .otherwise(F.lit(""))))
            .otherwise(F.lit("")))
    note = F.concat(note, F.when(F.col("po_box"), F.lit(" PO BOX")).otherwise(F.lit("")))
    return base.select("orderId", held.alias("held"), "po_box", F.when(note != "", note).alias("note"))


def stock_shortfall(lines: DataFrame, quants: DataFrame) -> DataFrame:
    """Per order with lines: whether any single line asks for more than is free."""
    free = free_stock(quants)
    short_line = F.col("free").isNull() | (F.col("units") > F.col("free"))
    return (lines.join(free, "product_id", "left").groupBy("orderId")
            .agg(F.bool_or(short_line).alias("short")))


def stock_allocation(run: IntakeFrames, quants: DataFrame) -> DataFrame:
    """How far free stock covers the lines of created orders, the oldest order first.

    What earlier lines asked for is summed by product and day first, so the lines of a product that sells a lot
    are ordered within a day only."""
    created = run.headers.join(run.created.select("orderId"), "orderId", "left_semi").select("orderId", "date_order")
    stock = free_stock(quants).select("product_id", F.greatest(F.floor("free"), F.lit(0)).alias("stock"))
    asked = F.greatest(F.coalesce("units", F.lit(0)), F.lit(0)).cast("bigint")
    day = F.coalesce(F.to_date("date_order"), F.lit("9999-12-31").cast("date"))
    lines = (run.lines.select("orderId", "item_index", "product_id", "units").join(created, "orderId")
             .withColumn("asked", asked).withColumn("day", day))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy("product_id", "day").agg(F.sum("asked").alias("n")).select(
        "product_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("days_before"))
    same_day = (Window.partitionBy("product_id", "day").orderBy(F.asc_nulls_last("date_order"), "orderId", "item_index")
                .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("days_before") + F.coalesce(F.sum("asked").over(same_day), F.lit(0))
    left = F.coalesce("stock", F.lit(0)) - F.col("before")
    given = (lines.join(days, ["product_id", "day"]).join(stock, "product_id", "left").withColumn("before", before)
             .withColumn("allocated", F.greatest(F.least("asked", left), F.lit(0)).cast("int"))
             .withColumn("missing", (F.col("asked") - F.col("allocated")).cast("int")))
    return given.select("orderId", "item_index", "product_id", "units", "allocated", "missing",
                        (F.max("missing").over(Window.partitionBy("orderId")) == 0).alias("complete"))


def order_profile(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Per order with lines: template weight x units, and any chemical product."""
    t = templates.select(F.col("id").alias("product_tmpl_id"), "weight", "x_chemical")
    return (lines.join(t, "product_tmpl_id", "left").groupBy("orderId").agg(
        F.sum(F.coalesce(F.col("weight"), F.lit(0)) * F.col("units")).try_cast("decimal(24,3)").alias("weight"),
        F.coalesce(F.bool_or(is_true(F.col("x_chemical"))), F.lit(False)).alias("chemical")))


def part_number_set(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Substitute part numbers of the line's template plus the ordered part, or
    the template's own number when the ordered part is one of the substitutes."""
    t = templates.select(F.col("id").alias("product_tmpl_id"), "x_sub_part_numbers", "x_part_number")
    subs = F.coalesce(F.col("x_sub_part_numbers"), F.array().cast("array<string>"))
    extra = F.when(F.coalesce(F.array_contains(subs, F.col("part")), F.lit(False)), F.col("x_part_number")) \
        .otherwise(F.col("part"))
    return (lines.join(t, "product_tmpl_id", "left")
            .select("orderId", "item_index", F.array_append(subs, extra).alias("part_numbers")))


# ---------------------------------------------------------------- whole intake

@dataclass
class IntakeFrames:
    """Every intermediate of one intake run, all lazy."""
    docs: DataFrame          # latest revision of each supported order
    items: DataFrame         # resolved items of supported orders
    states: DataFrame
    customers: DataFrame
    headers: DataFrame
    lines: DataFrame         # lines of orders not rejected
    holds: DataFrame
    shortfall: DataFrame
    profile: DataFrame
    rejects: DataFrame       # orderId, reasons
    created: DataFrame       # the order_intake result


def _materialize(df: DataFrame, cut: bool, name: str) -> DataFrame:
    """Cuts the lineage with a table written to the shared checkpoint folder."""
    return materialize(df, name) if cut else df


def intake(feed: DataFrame, tables: ErpTables, stores: tuple[int, ...] = rules.FEED_STORES,
           suppliers: tuple[str, ...] = rules.WAREHOUSE_SUPPLIERS, denylist: tuple[str, ...] = (),
           as_of: str | None = None, cut_lineage: bool = True) -> IntakeFrames:
    """Plans a whole intake run over ``feed`` against the ERP snapshot.

    The supported orders' documents and their resolved items feed every later
    step; with ``cut_lineage`` each is written once (to the folder named by
    ``spark.checkpoint.dir``) instead of being re-derived by each step.
    """
    docs = _materialize(supported_documents(feed, tables.sale_order, stores, suppliers, denylist), cut_lineage,
                        "intake_documents")
    resolved_all = _materialize(resolve_items(feed_items(docs.select("orderId", "parsed_items")),
                                              tables.product_template, tables.x_brands, tables.x_brand_mapping),
                                cut_lineage, "intake_items")

    ambiguous = {"ambiguous product": F.col("ambiguous")}
    resolved, _ = quarantine_orders(resolved_all, ambiguous, "orderId")
    all_lines = item_lines(resolved_all, docs)
    unfit = {"no units": (F.coalesce("units", F.lit(0)) == 0) & ~F.col("too_large"), OUT_OF_RANGE: F.col("too_large")}
    lines = all_lines.drop("too_large").join(
        rejected_orders((resolved_all, ambiguous), (all_lines, unfit), key="orderId"), "orderId", "left_anti")

    states = resolve_states(docs, tables.res_country_state)
    customers = normalize_customers(docs, tables.res_country_state)
    places = docs.select("orderId", F.col("shipTo.country").alias("country")).join(states, "orderId", "left")
    rejects = rejected_orders(
        (resolved_all, ambiguous), (all_lines, unfit),
        (places, {"unknown country": ~F.coalesce(F.col("country").isin("US", "CA"), F.lit(False)),
                  "unknown state": F.col("state_id").isNull()}), key="orderId")

    headers = order_headers(docs, as_of)
    holds = order_holds(docs, resolved)
    shortfall = stock_shortfall(lines, tables.stock_quant)
    profile = order_profile(lines, tables.product_template)
    line_counts = lines.groupBy("orderId").agg(F.count("*").cast("int").alias("lines"))
    created = (headers.join(rejects, "orderId", "left_anti")
               .join(holds, "orderId", "left")
               .join(shortfall, "orderId", "left")
               .join(line_counts, "orderId", "left")
               .select("orderId", "x_marketplace_id", "marketplace", "date_order", "service", "paid", "signature",
                       "held", "note", F.coalesce("short", F.lit(False)).alias("short"),
                       F.coalesce("lines", F.lit(0)).alias("lines")))
    return IntakeFrames(docs=docs, items=resolved, states=states, customers=customers,
                        headers=headers, lines=lines, holds=holds, shortfall=shortfall, profile=profile,
                        rejects=rejects, created=created)


def auto_ship_orders(run: IntakeFrames) -> DataFrame:
    """Created Amazon US orders with a service, not held, not short and not to a PO box."""
    c = run.created.where((F.col("marketplace") == "Amazon US") & F.col("service").isNotNull()
                          & ~F.col("held") & ~F.col("short"))
    boxes = run.holds.select("orderId", "po_box")
    totals = run.docs.select("orderId", F.col("orderTotal").alias("order_total"))
    return (c.join(boxes, "orderId").where(~F.col("po_box"))
            .join(run.states, "orderId", "left")
            .join(run.profile, "orderId", "left")
            .join(totals, "orderId")
            .select("orderId", "service", "state_id",
                    F.coalesce("weight", F.lit(0).cast("decimal(24,3)")).alias("weight"),
                    F.coalesce("chemical", F.lit(False)).alias("chemical"), "order_total"))


# ---------------------------------------------------------------- listings

def match_listings(templates: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings whose SKU contains a template's code anywhere (case-sensitive).

    A bare substring test would compare every template with every listing.
    Instead each listing SKU is exploded into its distinct substrings of every
    code length in use, and these are joined to whole codes.
    """
    # An empty code names no product, so it is given no listing.
    codes = templates.where(F.col("default_code") != "").select(F.col("id").alias("product_tmpl_id"), "default_code")
    # The distinct code lengths: a few small numbers.
    lengths = sorted(r[0] for r in codes.select(F.length("default_code")).distinct().collect())
    sku = F.col("x_name")

    def parts(k: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(sku) - k + 1, F.lit(1))),
                           lambda i: F.substring(sku, i, k))

    exploded = listings.select(F.col("id").alias("listing_id"), sku.alias("listing_sku"), F.explode(
        F.array_distinct(F.flatten(F.array(*map(parts, lengths or [1]))))).alias("default_code"))
    matches = codes.join(exploded, "default_code").select("product_tmpl_id", "listing_id", "listing_sku")
    all_codes = templates.where(F.col("default_code").isNotNull()).select(F.col("id").alias("product_tmpl_id"))
    return all_codes.join(matches, "product_tmpl_id", "left")


def union_channels(feeds: dict[str, DataFrame]) -> DataFrame:
    """One intake table from several channel feeds, each row tagged with its
    channel; columns a feed lacks are NULL."""
    tagged = [df.withColumn("channel", F.lit(name)) for name, df in feeds.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out

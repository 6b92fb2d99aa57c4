"""Stock and purchase costing.

Stock on hand is valued at the newest purchase receipts, which is what
first-in-first-out leaves unsold. Receipts are first summed per product and
day; a small window over those daily totals finds the days that can still
hold unsold stock, and only those days' receipts go through the per-receipt
running sum. The fine-grained window is partitioned by (product, day), so a
product with a huge receipt history is spread over many tasks and old history
is pruned before it is sorted.

"Latest" and "first" lookups are aggregates (``max_by``/``min_by`` over a
struct of the ordering columns) rather than ranked windows, so they combine
map-side and a hot product never lands whole in one sort.

Stock costs are put together with merge joins: each side grows with the
catalog or its history, so none is broadcast through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsledger.functions.exprs import first_variant
from partsledger.functions.rules import FREE_STOCK_EXCLUDED_LOCATIONS, REPORT_EXCLUDED_LOCATIONS, STOCK_COMPANY
from partsledger.sources.erp import ErpTables


def variant_templates(templates: DataFrame) -> DataFrame:
    """(product_id, product_tmpl_id): the template listing each variant, lowest id if several."""
    return (templates.select(F.col("id").alias("product_tmpl_id"),
                             F.explode("product_variant_ids").alias("product_id"))
            .where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.min("product_tmpl_id").alias("product_tmpl_id")))


def stock_move_receipts(moves: DataFrame) -> DataFrame:
    """Purchase receipts that value stock, ranked newest first per product variant."""
    receipts = _receipts(moves).withColumn("day", F.date_trunc("day", "date"))
    # Ranks within a day start after the receipts of newer days, so no task sorts a product's whole history.
    newer = Window.partitionBy("of_product").orderBy(F.desc("of_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (receipts.groupBy(F.col("product_id").alias("of_product"), F.col("day").alias("of_day"))
            .agg(F.count("*").alias("n"))
            .select("of_product", "of_day", F.coalesce(F.sum("n").over(newer), F.lit(0)).alias("newer")))
    in_day = Window.partitionBy("product_id", "day").orderBy(F.desc("date"), F.desc("move_id"))
    return (receipts.withColumn("nth", F.row_number().over(in_day))
            .join(days, F.col("product_id").eqNullSafe(F.col("of_product")) & F.col("day").eqNullSafe(F.col("of_day")))
            .select("move_id", "product_id", "date", "product_uom_qty", "price_unit",
                    (F.col("newer") + F.col("nth")).cast("int").alias("rank")))


def _receipts(moves: DataFrame) -> DataFrame:
    return moves.where(
        (F.col("state") == "done") & F.col("reference").contains("IN/") & F.col("origin").startswith("P")
        & F.col("price_unit").isNotNull() & (F.col("price_unit") != 0)
    ).select(F.col("id").alias("move_id"), "product_id", "date", "product_uom_qty", "price_unit")


def template_free(templates: DataFrame) -> DataFrame:
    """Per template: free stock (NULL as 0), rounded standard price and first variant."""
    return templates.select(
        F.col("id").alias("product_tmpl_id"),
        F.coalesce(F.col("free_to_use"), F.lit(0).cast("decimal(14,3)")).alias("free"),
        F.round(F.col("standard_price"), 2).alias("std"),
        first_variant(F.col("product_variant_ids")).alias("first_variant"))


def stock_layers(templates: DataFrame, moves: DataFrame) -> DataFrame:
    """Receipts that hold each template's free stock, newest first, with the quantity each takes.

    A receipt of quantity q with ``before`` units in newer receipts takes
    0 if before >= free, trunc(q) if before + q < free, else
    trunc(free) - trunc(before).
    """
    tmpl = (template_free(templates).where(F.col("free") > 0)
            .select("product_tmpl_id", "free", F.col("first_variant").alias("product_id")))
    receipts = _receipts(moves).join(tmpl.hint("merge"), "product_id").withColumn("day", F.date_trunc("day", "date"))
    daily = receipts.groupBy("product_tmpl_id", "day").agg(
        F.sum("product_uom_qty").alias("day_qty"), F.first("free").alias("free"))
    newer_days = (Window.partitionBy("product_tmpl_id").orderBy(F.col("day").desc())
                  .rowsBetween(Window.unboundedPreceding, -1))
    live_days = (daily.withColumn("before_day", F.coalesce(F.sum("day_qty").over(newer_days), F.lit(0)))
                 .where(F.col("before_day") < F.col("free"))
                 .select("product_tmpl_id", "day", "before_day"))
    newer_in_day = (Window.partitionBy("product_tmpl_id", "day")
                    .orderBy(F.col("date").desc(), F.col("move_id").desc())
                    .rowsBetween(Window.unboundedPreceding, -1))
    layered = (receipts.join(live_days.hint("merge"), ["product_tmpl_id", "day"])
               .withColumn("before", F.col("before_day")
                           + F.coalesce(F.sum("product_uom_qty").over(newer_in_day), F.lit(0))))
    q, before, free = F.col("product_uom_qty"), F.col("before"), F.col("free")
    taken = (F.when(before >= free, F.lit(0))
             .when(before + q < free, _trunc(q))
             .otherwise(_trunc(free) - _trunc(before)))
    return (layered.withColumn("taken", taken.cast("decimal(14,3)"))
            .where(F.col("taken") > 0)
            .select("product_tmpl_id", "move_id", "taken", "price_unit"))


def _trunc(col):
    """Truncate a decimal toward zero, keeping a decimal type."""
    return F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col)).cast("decimal(24,0)")


def latest_open_purchase(purchases: DataFrame) -> DataFrame:
    """Newest price per variant among purchase lines not done, not fully received, priced above 0."""
    open_lines = purchases.where(
        F.col("product_id").isNotNull() & (F.col("state") != "done")
        & (F.col("product_uom_qty") > F.col("qty_received")) & (F.col("price_unit") > 0))
    best = F.max_by(F.struct("price_unit", "id"), F.struct("write_date", "id"))
    return (open_lines.groupBy("product_id").agg(best.alias("b"))
            .select("product_id", F.col("b.price_unit").alias("price_unit"),
                    F.col("b.id").alias("purchase_line_id")))


def stock_unit_cost(templates: DataFrame, moves: DataFrame, purchases: DataFrame) -> DataFrame:
    """Unit cost of each template's stock on hand, with its source.

    free <= 0: the first variant's latest open purchase price, else the
    standard price. Otherwise receipts cover the free stock newest first and
    any remainder is valued at the standard price; a weighted cost of 0 falls
    back to the standard price.
    """
    tmpl = template_free(templates)
    layers = (stock_layers(templates, moves).groupBy("product_tmpl_id").agg(
        F.sum("taken").alias("taken"), F.sum(F.col("taken") * F.col("price_unit")).alias("value")))
    open_price = latest_open_purchase(purchases).select(
        F.col("product_id").alias("first_variant"), F.col("price_unit").alias("open_price"))
    joined = (tmpl.join(layers.hint("merge"), "product_tmpl_id", "left")
              .join(open_price.hint("merge"), "first_variant", "left"))
    free, std = F.col("free"), F.col("std")
    taken = F.coalesce(F.col("taken"), F.lit(0))
    value = F.coalesce(F.col("value"), F.lit(0))
    remainder = free - taken
    remainder_value = F.when(remainder == 0, F.lit(0)).otherwise(remainder * std)
    weighted = F.round((value + remainder_value) / free, 2)
    unit_cost = (F.when(free <= 0, F.coalesce(F.col("open_price"), std))
                 .when(weighted == 0, std)
                 .otherwise(weighted))
    source = (F.when(free <= 0, F.when(F.col("open_price").isNotNull(), "open_purchase").otherwise("standard"))
              .when(weighted == 0, "standard")
              .otherwise("receipts"))
    return joined.select("product_tmpl_id", "free", unit_cost.cast("decimal(18,4)").alias("unit_cost"),
                         source.alias("source"))


def free_stock(quants: DataFrame, company: int = STOCK_COMPANY,
               excluded_locations: tuple[int, ...] = FREE_STOCK_EXCLUDED_LOCATIONS) -> DataFrame:
    """Quantity less reserved per variant for one company, outside excluded locations."""
    kept = quants.where((F.col("company_id") == company) & ~F.col("location_id").isin(list(excluded_locations)))
    return kept.groupBy("product_id").agg(
        (F.sum("quantity") - F.sum("reserved_quantity")).cast("decimal(24,3)").alias("free"))


def stock_by_location(quants: DataFrame, company: int = STOCK_COMPANY,
                      excluded_locations: tuple[int, ...] = REPORT_EXCLUDED_LOCATIONS) -> DataFrame:
    """Available stock per quant, one row per quant."""
    kept = quants.where((F.col("company_id") == company) & ~F.col("location_id").isin(list(excluded_locations)))
    return kept.select(F.col("id").alias("quant_id"), "product_id", "location_id",
                       (F.col("quantity") - F.col("reserved_quantity")).cast("decimal(15,3)").alias("available"))


def asof_price_by_time(keys: DataFrame, purchases: DataFrame) -> DataFrame:
    """Latest purchase (price > 0, quantity > 0) at or before each (product_id, at) key.

    Keys are deduplicated first. Same-day matches come from a window over
    (product, day); earlier days come from a window over one summary row per
    product and day, so no window partition holds a product's whole history.
    """
    keys = keys.select("product_id", "at").where(F.col("product_id").isNotNull()).distinct() \
        .withColumn("day", F.date_trunc("day", "at"))
    buys = (purchases.where((F.col("price_unit") > 0) & (F.col("product_uom_qty") > 0)
                            & F.col("product_id").isNotNull())
            .select("product_id", F.col("write_date").alias("at"), "price_unit", "id")
            .withColumn("day", F.date_trunc("day", "at")))
    buy = F.struct(F.col("at").alias("bt"), F.col("id").alias("bid"), F.col("price_unit").alias("bp"))
    events = (buys.select("product_id", "day", "at", F.lit(0).alias("kind"), "id", buy.alias("buy"))
              .unionByName(keys.select("product_id", "day", "at", F.lit(1).alias("kind"),
                                       F.lit(None).cast("long").alias("id"),
                                       F.lit(None).cast(buy_type(purchases)).alias("buy"))))
    in_day = (Window.partitionBy("product_id", "day").orderBy("at", "kind", "id")
              .rowsBetween(Window.unboundedPreceding, 0))
    same_day = (events.withColumn("same", F.last("buy", ignorenulls=True).over(in_day))
                .where(F.col("kind") == 1).select("product_id", "day", "at", "same"))
    daily = buys.groupBy("product_id", "day").agg(
        F.max_by(F.struct(F.col("at").alias("bt"), F.col("id").alias("bid"), F.col("price_unit").alias("bp")),
                 F.struct("at", "id")).alias("buy"))
    day_events = (daily.select("product_id", "day", F.lit(1).alias("kind"), "buy")
                  .unionByName(keys.select("product_id", "day").distinct()
                               .select("product_id", "day", F.lit(0).alias("kind"),
                                       F.lit(None).cast(buy_type(purchases)).alias("buy"))))
    earlier = (Window.partitionBy("product_id").orderBy("day", "kind")
               .rowsBetween(Window.unboundedPreceding, 0))
    prior = (day_events.withColumn("prior", F.last("buy", ignorenulls=True).over(earlier))
             .where(F.col("kind") == 0).select("product_id", "day", "prior"))
    best = F.coalesce(F.col("same"), F.col("prior"))
    return (same_day.join(prior, ["product_id", "day"], "left")
            .select("product_id", "at", best.bp.alias("price_unit"), best.bid.alias("purchase_line_id")))


def buy_type(purchases: DataFrame) -> str:
    price_type = dict(purchases.dtypes)["price_unit"]
    return f"struct<bt:timestamp_ntz,bid:bigint,bp:{price_type}>"


def asof_purchase_price(lines_with_dates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per line (line_id, product_id, date_order): the purchase price in force at the order date."""
    lines = lines_with_dates.where(F.col("product_id").isNotNull())
    prices = asof_price_by_time(lines.select("product_id", F.col("date_order").alias("at")), purchases)
    return (lines.join(prices, (lines.product_id == prices.product_id) & (lines.date_order == prices.at), "left")
            .select(lines.line_id, prices.price_unit, prices.purchase_line_id))


def offer_prices(offers: DataFrame) -> DataFrame:
    """Per template: price of its lowest-id offer with min_qty 1, and of its lowest-id offer."""
    return offers.groupBy("product_tmpl_id").agg(
        F.min_by("price", F.when(F.col("min_qty") == 1, F.col("id"))).alias("min1_price"),
        F.min_by("price", "id").alias("first_price"))


def historical_unit_cost(lines_with_dates: DataFrame, tables: ErpTables) -> DataFrame:
    """Per line: the first of the as-of purchase price, a min-qty-1 offer, any offer, its own price.

    ``lines_with_dates`` has line_id, product_id, date_order and own_price.
    """
    asof = asof_purchase_price(lines_with_dates, tables.purchase_order_line) \
        .withColumnRenamed("price_unit", "price_unit_asof").drop("purchase_line_id")
    variants = variant_templates(tables.product_template)
    offers = offer_prices(tables.product_supplierinfo)
    joined = (lines_with_dates.join(asof, "line_id", "left")
              .join(variants, "product_id", "left")
              .join(offers, "product_tmpl_id", "left"))
    unit_cost = F.coalesce("price_unit_asof", "min1_price", "first_price", "own_price")
    source = (F.when(F.col("price_unit_asof").isNotNull(), "purchase")
              .when(F.col("min1_price").isNotNull(), "offer_min1")
              .when(F.col("first_price").isNotNull(), "offer")
              .otherwise("own_price"))
    return joined.select(
        "line_id", unit_cost.cast("decimal(18,4)").alias("unit_cost"), source.alias("source"))


def inventory_valuation(unit_costs: DataFrame) -> DataFrame:
    """Value of free stock per template: free x unit cost, half-up to cents, for
    templates with stock and a known cost."""
    return (unit_costs.where((F.col("free") > 0) & F.col("unit_cost").isNotNull())
            .select("product_tmpl_id", "free", "unit_cost",
                    F.round(F.col("free") * F.col("unit_cost"), 2).cast("decimal(28,2)").alias("value")))

"""Order margins after commission, stock or vendor cost, fulfilment fees and delivery.

Three jobs price orders that are ``done`` and have no margin yet:

* warehouse: orders shipped from own stock, costed at the stock unit cost;
* dropship: vendor-fulfilled orders, costed at the cost stored on each line;
* historical: every pending order, costed at the purchase price in force on
  the order date.

Each job is one plan: the pending orders' lines are joined to their listing
fee (by SKU) and unit cost (by product), then folded in a single aggregate per
order that yields the route flags, delivery cost, goods value, fees and the
reasons an order cannot be priced. Orders that cannot be priced are
quarantined with every reason while the others proceed.

Pending orders, listings and costs all grow with the business, so lines meet
them in merge joins: Spark judges a stored table by its compressed size, and
would send one many times as large through the driver to broadcast it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsledger.functions import rules
from partsledger.functions.exprs import is_true, not_true
from partsledger.functions.skus import with_sku_parts
from partsledger.operators.costing import historical_unit_cost, stock_unit_cost, variant_templates
from partsledger.operators.quarantine import OUT_OF_RANGE, reasons_of, too_wide
from partsledger.session import materialize
from partsledger.sources.erp import ErpTables

JOBS = ("warehouse", "dropship", "historical")
MONEY = "decimal(18,2)"


def _dec(value, precision: int = 9, scale: int = 6) -> Column:
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


# ---------------------------------------------------------------- order sets

def pending_orders(orders: DataFrame, denylist: tuple[int, ...] = ()) -> DataFrame:
    """Orders that are ``done`` (exactly) and have no margin, minus a denylist."""
    kept = orders.where((F.col("state") == "done") & F.col("x_marginality").isNull())
    if denylist:
        kept = kept.where(~F.col("id").isin(list(denylist)))
    return kept.select(
        F.col("id").alias("order_id"), F.col("x_marketplace_name").alias("marketplace"),
        F.coalesce("x_customer_delivery_paid", F.lit(0).cast("decimal(18,2)")).alias("paid"),
        "date_order")


def _route_flags(lines: DataFrame) -> list[Column]:
    route6 = F.coalesce(F.col("route_id") == rules.DROPSHIP_ROUTE, F.lit(False))
    special = F.coalesce(F.col("price_unit") == rules.SPECIAL_PRICE, F.lit(False))
    stored_cost = F.coalesce(F.col("x_unit_cost_stock") > 0, F.lit(False))
    return [
        F.bool_or(route6 | special).alias("not_warehouse"),
        F.bool_or(route6 | (special & stored_cost)).alias("is_dropship"),
    ]


def _order_route_flags(pending: DataFrame, lines: DataFrame) -> DataFrame:
    flags = lines.groupBy("order_id").agg(*_route_flags(lines))
    return pending.join(flags, "order_id")


def warehouse_orders(pending: DataFrame, lines: DataFrame) -> DataFrame:
    """Pending orders with lines and no dropship-route or special-price line."""
    return _order_route_flags(pending, lines).where(~F.col("not_warehouse")).select("order_id")


def dropship_orders(pending: DataFrame, lines: DataFrame) -> DataFrame:
    """Pending orders with a dropship-route line, or a special-price line with a positive stored cost."""
    return _order_route_flags(pending, lines).where(F.col("is_dropship")).select("order_id")


# ---------------------------------------------------------------- listings

def listing_first_per_sku(listings: DataFrame) -> DataFrame:
    """One listing row per (channel, x_name): the lowest id."""
    first = F.min_by(F.struct("id", "x_fee", "x_fee_fba", "x_item_id"), "id")
    return (listings.groupBy("channel", "x_name").agg(first.alias("r"))
            .select("channel", "x_name", "r.id", "r.x_fee", "r.x_fee_fba", "r.x_item_id"))


def listing_fees(listings: DataFrame) -> DataFrame:
    """Per SKU text: fee and fulfilment fee of the lowest-id Amazon listing, and the
    fee of the lowest-id Walmart listing whose fee is positive."""
    amazon_id = F.when(F.col("channel") == "amazon", F.col("id"))
    walmart_id = F.when((F.col("channel") == "walmart") & (F.col("x_fee") > 0), F.col("id"))
    return (listings.where(F.col("channel").isin("amazon", "walmart"))
            .groupBy(F.col("x_name").alias("x_order_sku"))
            .agg(F.min_by(F.struct("x_fee", "x_fee_fba"), amazon_id).alias("amazon"),
                 F.min(amazon_id).alias("amazon_id"),
                 F.min_by("x_fee", walmart_id).alias("walmart_fee"))
            .select("x_order_sku",
                    F.when(F.col("amazon_id").isNotNull(), F.lit(True)).alias("amazon_listed"),
                    F.col("amazon.x_fee").alias("amazon_fee"),
                    F.col("amazon.x_fee_fba").alias("amazon_fba_fee"),
                    "walmart_fee"))


def keep_expr(job: str, marketplace: Column, amazon_fee: Column, walmart_fee: Column,
              is_delivery: Column) -> Column:
    """Share of the price kept after commission, by marketplace and job."""
    if job not in JOBS:
        raise ValueError(f"job must be one of {JOBS}")
    one = _dec(1)
    shopify = _dec(rules.SHOPIFY_DROPSHIP_KEEP) if job == "dropship" else one
    ebay = one if job == "historical" else _dec(rules.EBAY_KEEP)
    default = _dec(rules.DEFAULT_LISTING_KEEP)

    def by_fee(fee: Column) -> Column:
        return F.coalesce((one - fee / 100).cast("decimal(9,6)"), default)

    return (F.when(is_true(is_delivery), one)
            .when(marketplace.isin(list(rules.AMAZON_MARKETPLACES)), by_fee(amazon_fee))
            .when(marketplace.isin(list(rules.WALMART_MARKETPLACES)), by_fee(walmart_fee))
            .when(marketplace.isin(list(rules.SHOPIFY_MARKETPLACES)), shopify)
            .when(marketplace.isin(list(rules.EBAY_MARKETPLACES)), ebay)
            .otherwise(one)).cast("decimal(9,6)")


def fba_fee_expr(marketplace: Column, amazon_fba_fee: Column) -> Column:
    return (F.when(marketplace.isin(list(rules.FBA_FEE_MARKETPLACES)), F.coalesce(amazon_fba_fee, F.lit(0)))
            .otherwise(F.lit(0))).cast("decimal(18,2)")


# ---------------------------------------------------------------- lines

def pending_lines(tables: ErpTables, denylist: tuple[int, ...] = ()) -> DataFrame:
    """Lines of pending orders with their order's marketplace, paid amount and date."""
    pending = pending_orders(tables.sale_order, denylist)
    lines = tables.sale_order_line.select(
        F.col("id").alias("line_id"), "order_id", "product_id", "name", "is_delivery", "price_unit",
        "price_total", "product_uom_qty", "route_id", "x_order_sku", "x_unit_cost_stock")
    return lines.join(pending.hint("merge"), "order_id")


def with_commission(lines: DataFrame, listings: DataFrame, *jobs: str) -> DataFrame:
    """Adds keep, net (price_total x keep) and fba_fee to pending lines, by the rates of the first job; each
    further job adds its own net as ``net_<job>``."""
    fees = listing_fees(listings)
    joined = lines.join(fees.hint("merge"), "x_order_sku", "left")
    keep, *others = [keep_expr(job, F.col("marketplace"), F.col("amazon_fee"), F.col("walmart_fee"), F.col("is_delivery"))
                     for job in jobs]
    lookup = {"amazon_fee", "walmart_fee", "amazon_fba_fee", "amazon_listed"}
    net = lambda share: (F.col("price_total") * share).cast("decimal(28,8)")
    return joined.select(
        *[c for c in joined.columns if c not in lookup], keep.alias("keep"), net(keep).alias("net"),
        fba_fee_expr(F.col("marketplace"), F.col("amazon_fba_fee")).alias("fba_fee"),
        *(net(share).alias(f"net_{job}") for job, share in zip(jobs[1:], others)))


def line_commission(tables: ErpTables, job: str) -> DataFrame:
    """Share kept after commission and net revenue per line of a pending order."""
    return with_commission(pending_lines(tables), tables.x_marketplace_sku, job) \
        .select("line_id", "order_id", "keep", "net")


def line_fba_fee(tables: ErpTables) -> DataFrame:
    """Fulfilment fee per line of a pending order (0 off the fee-bearing FBA marketplaces)."""
    return with_commission(pending_lines(tables), tables.x_marketplace_sku, "warehouse") \
        .select("line_id", "order_id", "fba_fee")


def _estimated_amount() -> tuple[Column, Column]:
    """(is_estimate, amount) of a delivery line: the text after the first '$' for a
    zero-priced 'Estimated Cost' line, else its price_total."""
    is_estimate = (F.col("price_total") == 0) & F.col("name").contains("Estimated Cost")
    after_dollar = F.when(F.instr("name", "$") > 0, F.expr("substr(name, instr(name, '$') + 1)"))
    text = F.trim(F.replace(after_dollar, F.lit(" )"), F.lit("")))
    amount = F.when(is_estimate, text.try_cast("decimal(18,2)")).otherwise(F.col("price_total"))
    return is_estimate, amount


def _delivery_aggs() -> list[Column]:
    is_estimate, amount = _estimated_amount()
    delivery_line = is_true(F.col("is_delivery"))
    bad = delivery_line & is_estimate & amount.isNull()
    ok = ~F.coalesce(F.bool_or(bad), F.lit(False))
    total = F.coalesce(F.sum(F.when(delivery_line, amount)), F.lit(0))
    return [F.when(ok, total).cast("decimal(28,2)").alias("delivery"), ok.alias("parse_ok")]


def delivery_cost(lines: DataFrame) -> DataFrame:
    """Delivery cost per order from its delivery lines, reading estimated costs from the name."""
    return lines.groupBy("order_id").agg(*_delivery_aggs()).withColumn("delivery", F.col("delivery").try_cast(MONEY))


# ---------------------------------------------------------------- margins

def _goods_aggs(marketplace: Column, cost: Column, ebay_charge: bool) -> list[Column]:
    goods_line = not_true(F.col("is_delivery"))
    line_value = F.col("net") - cost * F.col("product_uom_qty")
    if ebay_charge:
        charge = F.when(marketplace.isin(list(rules.EBAY_MARKETPLACES)), _dec(rules.EBAY_LINE_CHARGE, 4, 2)) \
            .otherwise(_dec(0, 4, 2))
        line_value = line_value - charge
    # A goods line that cannot be valued makes the whole goods sum unknown.
    unknown = F.coalesce(F.bool_or(goods_line & line_value.isNull()), F.lit(False))
    goods = F.when(~unknown, F.coalesce(F.sum(F.when(goods_line, line_value)), F.lit(0)))
    gross = F.sum(F.when(F.col("is_delivery") == F.lit(False), F.col("price_total")))
    return [goods.alias("goods"), F.coalesce(gross, F.lit(0)).alias("gross"),
            F.first(marketplace).alias("marketplace"), F.first("paid").alias("paid"),
            F.first("date_order").alias("date_order")]


def _ratio(margin: Column, gross: Column, paid: Column) -> Column:
    base = (gross + paid).cast("double")
    return F.when(gross > 0, F.try_divide(margin.cast("double"), base)).otherwise(F.lit(0.0))


def _trunc_qty(qty: Column) -> Column:
    return F.when(qty >= 0, F.floor(qty)).otherwise(F.ceil(qty)).cast("decimal(14,0)")


def warehouse_costed_lines(tables: ErpTables, denylist: tuple[int, ...] = ()) -> DataFrame:
    """Pending lines with commission, FBA fee, SKU case quantity and stock unit cost, and the net revenue that the
    dropship job would see."""
    lines = with_commission(pending_lines(tables, denylist), tables.x_marketplace_sku, "warehouse", "dropship")
    costs = stock_unit_cost(tables.product_template, tables.stock_move, tables.purchase_order_line)
    variant_cost = variant_templates(tables.product_template).join(costs.hint("merge"), "product_tmpl_id", "left") \
        .select("product_id", "product_tmpl_id", "unit_cost")
    costed = lines.join(variant_cost.hint("merge"), "product_id", "left")
    parsed = with_sku_parts(costed, "x_order_sku", prefix="sku_")
    return parsed.select(*costed.columns, F.col("sku_case_qty").alias("case_qty"), F.col("sku_valid"))


def _order_summary(tables: ErpTables, denylist: tuple[int, ...] = ()) -> DataFrame:
    """One row per pending order with everything the warehouse and the dropship
    margin need, from a single pass over its lines.

    Lines are first aggregated per (order, FBA fee), then per order. The
    Canadian FBA charge rounds each line's fee at the order's first-line
    quantity per case, which is only known per order; since it depends on the
    line only through its fee, the per-order step keeps the distinct fees with
    their line counts (at most one entry per fee value of the order) and
    applies the rounding once per fee.
    """
    lines = warehouse_costed_lines(tables, denylist)
    mk = F.col("marketplace")
    fee = F.col("fba_fee")
    route6 = F.coalesce(F.col("route_id") == rules.DROPSHIP_ROUTE, F.lit(False))
    special = F.coalesce(F.col("price_unit") == rules.SPECIAL_PRICE, F.lit(False))
    stored_cost = F.coalesce(F.col("x_unit_cost_stock") > 0, F.lit(False))
    is_estimate, amount = _estimated_amount()
    delivery_line = is_true(F.col("is_delivery"))
    goods_line = not_true(F.col("is_delivery"))
    charge = F.when(mk.isin(list(rules.EBAY_MARKETPLACES)), _dec(rules.EBAY_LINE_CHARGE, 4, 2)).otherwise(_dec(0, 4, 2))
    line_value = F.col("net") - F.col("unit_cost") * F.col("product_uom_qty") - charge
    vendor_value = F.col("net_dropship") - F.col("x_unit_cost_stock") * F.col("product_uom_qty") - charge
    us_term = F.when(fee == 0, F.lit(0)).otherwise(
        F.round(F.try_divide(fee * _trunc_qty(F.col("product_uom_qty")), F.col("case_qty")), 2))
    first = F.struct(F.col("line_id"), F.col("product_uom_qty").alias("q"), F.col("case_qty").alias("c"))
    per_fee = lines.groupBy("order_id", "fba_fee").agg(
        F.bool_or(route6 | special).alias("not_warehouse"),
        F.bool_or(route6 | (special & stored_cost)).alias("is_dropship"),
        F.bool_or(delivery_line & is_estimate & amount.isNull()).alias("bad_parse"),
        F.sum(F.when(delivery_line, amount)).alias("delivery"),
        F.bool_or(goods_line & line_value.isNull()).alias("goods_unknown"),
        F.sum(F.when(goods_line, line_value)).alias("goods"),
        F.bool_or(goods_line & vendor_value.isNull()).alias("vendor_goods_unknown"),
        F.sum(F.when(goods_line, vendor_value)).alias("vendor_goods"),
        F.bool_or(goods_line & F.col("x_unit_cost_stock").isNull()).alias("no_line_cost"),
        F.sum(F.when(F.col("is_delivery") == F.lit(False), F.col("price_total"))).alias("gross"),
        F.sum(us_term).alias("us_fba"),
        F.count("*").alias("n"),
        F.min_by(first, F.col("line_id")).alias("first"),
        F.bool_or(F.col("product_tmpl_id").isNull()).alias("no_product"),
        F.bool_or(F.col("product_tmpl_id").isNotNull() & F.col("unit_cost").isNull()).alias("no_unit_cost"),
        F.bool_or((fee != 0) & (~F.col("sku_valid") | (F.col("case_qty") == 0))).alias("bad_case"),
        F.max(mk).alias("marketplace"), F.max("paid").alias("paid"), F.max("date_order").alias("date_order"))
    summary = per_fee.groupBy("order_id").agg(
        F.bool_or("not_warehouse").alias("not_warehouse"), F.bool_or("is_dropship").alias("is_dropship"),
        F.bool_or("bad_parse").alias("bad_parse"), F.sum("delivery").alias("delivery"),
        F.bool_or("goods_unknown").alias("goods_unknown"), F.sum("goods").alias("goods"),
        F.bool_or("vendor_goods_unknown").alias("vendor_goods_unknown"), F.sum("vendor_goods").alias("vendor_goods"),
        F.bool_or("no_line_cost").alias("no_line_cost"),
        F.sum("gross").alias("gross"), F.sum("us_fba").alias("us_fba"),
        F.bool_or(F.col("fba_fee") == 0).alias("zero_fee"),
        F.min_by("first", F.col("first.line_id")).alias("first"),
        F.collect_list(F.when(F.col("fba_fee") != 0, F.struct("fba_fee", "n"))).alias("fees"),
        F.bool_or("no_product").alias("no_product"), F.bool_or("no_unit_cost").alias("no_unit_cost"),
        F.bool_or("bad_case").alias("bad_case"),
        F.max("marketplace").alias("marketplace"), F.max("paid").alias("paid"),
        F.max("date_order").alias("date_order"))
    factor = _dec(rules.CAD_FACTOR, 17, 16)
    q1, c1 = _trunc_qty(F.col("first.q")), F.col("first.c").cast("decimal(10,0)")
    ca_total = F.aggregate(
        "fees", F.lit(0).cast("decimal(38,2)"),
        lambda acc, x: acc + (F.round(F.try_divide(x["fba_fee"] * factor * q1, c1), 2) * x["n"]).cast("decimal(38,2)"))
    return summary.select(
        "order_id", "not_warehouse", "is_dropship", "marketplace", "paid", "date_order", "zero_fee", "no_product",
        "no_unit_cost", "bad_case", "us_fba", "first", "no_line_cost",
        F.col("gross").alias("gross_raw"),
        F.when(~F.col("bad_parse"), F.coalesce(F.col("delivery"), F.lit(0))).cast("decimal(28,2)").alias("delivery"),
        (~F.col("bad_parse")).alias("parse_ok"),
        F.when(~F.col("goods_unknown"), F.coalesce(F.col("goods"), F.lit(0))).alias("goods"),
        F.when(~F.col("vendor_goods_unknown"), F.coalesce(F.col("vendor_goods"), F.lit(0))).alias("vendor_goods"),
        F.when(F.col("marketplace").isin(list(rules.FBA_CA_MARKETPLACES)), ca_total).alias("ca_fba"),
    ).withColumn("gross", F.coalesce(F.col("gross_raw"), F.lit(0))).drop("gross_raw")


def _warehouse_price() -> tuple[Column, Column, Column]:
    """Margin, note and quarantine reasons of a summarised order shipped from own stock."""
    mk, delivery, paid, goods = F.col("marketplace"), F.col("delivery"), F.col("paid"), F.col("goods")
    fba = mk.isin(list(rules.FBA_US_MARKETPLACES + rules.FBA_CA_MARKETPLACES))
    us = mk.isin(list(rules.FBA_US_MARKETPLACES))
    fba_total = F.when(us, F.col("us_fba")).otherwise(F.col("ca_fba"))
    # The Canadian charge needs the first line's case quantity, whichever line bears the fee.
    no_case = F.col("bad_case") | (~us & F.col("ca_fba").isNull())
    margin = (F.when(delivery > 0, F.round(goods - delivery, 2) + paid)
              .when(fba, F.round(goods, 2) - fba_total + paid)
              .otherwise(F.round(goods, 2) + paid))
    note = (F.when(delivery > 0, F.lit(None).cast("string"))
            .when(fba, F.when(F.col("zero_fee"), F.lit("not found FBA Fee")))
            .otherwise(F.lit("without delivery")))
    reasons = reasons_of({
        "estimated cost unparsable": ~F.col("parse_ok"),
        "no product": F.col("no_product"),
        "no unit cost": F.col("no_unit_cost"),
        "no case quantity": fba & ~(F.coalesce(delivery, F.lit(0)) > 0) & no_case,
        OUT_OF_RANGE: too_wide(margin, MONEY),
    })
    return margin, note, reasons


def _dropship_price(goods: Column) -> tuple[Column, Column, Column]:
    """Margin, note and quarantine reasons of a summarised order that vendors fulfil."""
    delivery, paid = F.col("delivery"), F.col("paid")
    margin = (F.when(delivery > 0, F.round(goods - delivery, 2) + paid)
              .otherwise(F.round(goods, 2) + paid))
    reasons = reasons_of({"estimated cost unparsable": ~F.col("parse_ok"), "no line cost": F.col("no_line_cost"),
                          OUT_OF_RANGE: too_wide(margin, MONEY)})
    return margin, F.lit(None).cast("string"), reasons


def _priced(summary: DataFrame, job: Column, price: tuple[Column, Column, Column]) -> DataFrame:
    margin, note, reasons = price
    return (summary.select("order_id", job.alias("job"), "marketplace", "date_order", "gross", "paid",
                           margin.try_cast(MONEY).alias("margin"), note.alias("note"), reasons.alias("reasons"))
            .select("order_id", "job", "marketplace", "date_order", "margin", "note",
                    _ratio(F.col("margin"), F.col("gross"), F.col("paid")).alias("ratio"), "reasons"))


def warehouse_margin(tables: ErpTables, denylist: tuple[int, ...] = ()) -> DataFrame:
    """Margin, note and ratio of warehouse orders that can be priced."""
    summary = _order_summary(tables, denylist).where(~F.col("not_warehouse"))
    return (_priced(summary, F.lit("warehouse"), _warehouse_price()).where(F.size("reasons") == 0)
            .select("order_id", "margin", "note", "ratio"))


def dropship_margin(tables: ErpTables, denylist: tuple[int, ...] = ()) -> DataFrame:
    """Margin and ratio of dropship orders that can be priced; the note is always NULL. Stock costs and case
    quantities play no part, so this job alone needs fewer joins than both together."""
    lines = with_commission(pending_lines(tables, denylist), tables.x_marketplace_sku, "dropship")
    summary = lines.groupBy("order_id").agg(
        *_route_flags(lines), *_delivery_aggs(),
        *_goods_aggs(F.col("marketplace"), F.col("x_unit_cost_stock"), ebay_charge=True),
        F.bool_or(not_true(F.col("is_delivery")) & F.col("x_unit_cost_stock").isNull()).alias("no_line_cost"))
    return (_priced(summary.where("is_dropship"), F.lit("dropship"), _dropship_price(F.col("goods")))
            .where(F.size("reasons") == 0).select("order_id", "margin", "note", "ratio"))


def margin_results(tables: ErpTables, denylist: tuple[int, ...] = ()) -> DataFrame:
    """Every order of the warehouse and dropship jobs: order_id, job, marketplace, date_order, margin, note, ratio
    and the reasons why it cannot be priced, if any.

    No order belongs to both jobs, so one pass over the lines prices each by its own."""
    summary = _order_summary(tables, denylist).where("is_dropship or not not_warehouse")
    dropship = F.col("is_dropship")
    price = [F.when(dropship, theirs).otherwise(own)
             for theirs, own in zip(_dropship_price(F.col("vendor_goods")), _warehouse_price())]
    return _priced(summary, F.when(dropship, F.lit("dropship")).otherwise(F.lit("warehouse")), tuple(price))


def margin_quarantine(tables: ErpTables, denylist: tuple[int, ...] = ()) -> DataFrame:
    """(order, job) pairs that a margin job cannot price, with every reason."""
    return margin_results(tables, denylist).where(F.size("reasons") > 0).select("order_id", "job", "reasons")


def margin_audit(tables: ErpTables) -> DataFrame:
    """Stored margins of finished orders beside the margins that today's tables give.

    Every priced order is priced again as if it had no margin; orders that cannot be priced have no
    row. ``stored`` is the number at the start of the stored text.
    """
    priced = tables.sale_order.where((F.col("state") == "done") & F.col("x_marginality").isNotNull())
    scope = tables.replace(sale_order=priced.withColumn("x_marginality", F.lit(None).cast("string")))
    again = margin_results(scope).where(F.size("reasons") == 0).select("order_id", "job", "margin")
    stored = priced.select(F.col("id").alias("order_id"), F.split_part("x_marginality", F.lit(" "), F.lit(1))
                           .try_cast("decimal(18,2)").alias("stored"))
    return again.join(stored, "order_id").select(
        "order_id", "job", "stored", F.col("margin").cast("decimal(18,2)").alias("margin"),
        (F.col("margin") - F.col("stored")).cast("decimal(19,2)").alias("difference"))


def historical_margin(tables: ErpTables, cut_lineage: bool = True) -> DataFrame:
    """Margin of every pending order with lines at the purchase price in force on its date.

    The pending lines feed both the as-of price lookup (by product and date)
    and the margin itself; with ``cut_lineage`` they are written once (to the
    folder named by ``spark.checkpoint.dir``), so the order lines are read once.
    Pending lines are the unpriced backlog, a small part of all lines.
    """
    lines = with_commission(pending_lines(tables), tables.x_marketplace_sku, "historical")
    if cut_lineage:
        lines = materialize(lines, "historical_lines")
    costs = historical_unit_cost(
        lines.select("line_id", "product_id", "date_order", F.col("price_unit").alias("own_price")), tables)
    costed = lines.join(costs, "line_id", "left")
    mk = F.col("marketplace")
    first_line = F.min_by(F.struct(F.col("fba_fee").alias("f"), F.col("product_uom_qty").alias("q")), "line_id")
    summary = costed.groupBy("order_id").agg(
        *_delivery_aggs(), *_goods_aggs(mk, F.col("unit_cost"), ebay_charge=False),
        first_line.alias("first"))
    delivery, paid, goods = F.col("delivery"), F.col("paid"), F.col("goods")
    f, q = F.col("first.f"), F.col("first.q")
    margin = (F.when(delivery > 0, F.round(goods - delivery, 2) + paid)
              .when(f != 0, F.round(goods, 2) - F.round(f * _trunc_qty(q), 2) + paid)
              .otherwise(F.round(goods, 2) + paid)).try_cast(MONEY)
    note = F.when(~(delivery > 0) & (f == 0), F.lit("not found FBA Fee"))
    return summary.where(F.col("parse_ok")).select("order_id", margin.alias("margin"), note.alias("note"))


def margin_by_marketplace_month(tables: ErpTables) -> DataFrame:
    """Order count, margin total and mean ratio per marketplace, month and margin job."""
    both = margin_results(tables).where(F.size("reasons") == 0)
    return (both.groupBy("marketplace", F.to_date(F.date_trunc("month", "date_order")).alias("month"), "job")
            .agg(F.count("*").alias("orders"), F.sum("margin").cast("decimal(28,2)").alias("margin"),
                 F.avg("ratio").alias("mean_ratio")))


# ---------------------------------------------------------------- line facts

def order_line_facts(tables: ErpTables) -> DataFrame:
    """Each order line with its order header and catalog template."""
    orders = tables.sale_order.select(F.col("id").alias("order_id"), F.col("x_marketplace_name").alias("marketplace"),
                                      "date_order", "state")
    lines = tables.sale_order_line.select(F.col("id").alias("line_id"), "order_id", "product_id")
    variants = variant_templates(tables.product_template)
    return (lines.join(orders, "order_id").join(variants, "product_id", "left")
            .select("line_id", "order_id", "marketplace", "date_order", "state", "product_tmpl_id"))


def nest_order_lines(lines: DataFrame) -> DataFrame:
    """One row per order with its lines as an array sorted by line id."""
    line = F.struct(F.col("id").alias("line_id"), "product_id", "product_uom_qty", "price_total", "is_delivery")
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))


def pending_scope(tables: ErpTables, cut_lineage: bool = True) -> ErpTables:
    """The bundle with sale_order_line cut down to the lines of pending orders.

    Every margin job only looks at those lines, so jobs that run several
    margin jobs read the line table once; with ``cut_lineage`` the cut is
    written (to the folder named by ``spark.checkpoint.dir``).
    """
    pending = pending_orders(tables.sale_order).select("order_id")
    lines = tables.sale_order_line.join(pending.hint("merge"), "order_id", "left_semi")
    if cut_lineage:
        lines = materialize(lines, "pending_lines")
    return tables.replace(sale_order_line=lines)

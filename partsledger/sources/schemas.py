"""Declared schemas of the ERP snapshot tables and the raw order feed.

Every table is read with its schema declared here, never inferred, so that a
file with a drifted type fails at the scan instead of deep inside a job.
Money is decimal(18,2), unit cost decimal(18,4), quantity decimal(14,3),
fee rate decimal(9,6); timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
COST = DecimalType(18, 4)
QTY = DecimalType(14, 3)
RATE = DecimalType(9, 6)
TS = TimestampNTZType()
LONG = LongType()
STR = StringType()
BOOL = BooleanType()
INT = IntegerType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RES_COUNTRY_STATE = _schema(("id", LONG), ("name", STR), ("code", STR), ("country_id", LONG))

RES_PARTNER = _schema(
    ("id", LONG), ("name", STR), ("email", STR), ("phone", STR), ("street", STR),
    ("street2", STR), ("city", STR), ("zip", STR), ("state_id", LONG), ("country_id", LONG),
    ("lang", STR), ("active", BOOL), ("is_company", BOOL), ("customer_rank", INT),
    ("supplier_rank", INT), ("type", STR), ("create_date", TS),
)

ORDERPOINT = StructType([
    StructField("name", STR, True),
    StructField("product_min_qty", DoubleType(), True),
    StructField("product_max_qty", DoubleType(), True),
    StructField("qty_multiple", DoubleType(), True),
    StructField("active", BOOL, True),
])

PRODUCT_TEMPLATE = _schema(
    ("id", LONG), ("default_code", STR), ("name", STR), ("active", BOOL), ("company_id", LONG),
    ("type", STR), ("route_ids", ArrayType(LONG)), ("x_brand", LONG), ("x_brand_short", STR),
    ("x_part_number", STR), ("weight", QTY), ("weight_uom_name", STR), ("x_length", QTY),
    ("x_width", QTY), ("x_height", QTY), ("x_chemical", BOOL), ("x_oversized", BOOL),
    ("x_map_price", MONEY), ("x_upc", STR), ("barcode", STR), ("standard_price", COST),
    ("free_to_use", QTY), ("purchased_product_qty", QTY), ("product_variant_ids", ArrayType(LONG)),
    ("x_sub_part_numbers", ArrayType(STR)), ("orderpoints", ArrayType(ORDERPOINT)), ("write_date", TS),
)

PRODUCT_SUPPLIERINFO = _schema(
    ("id", LONG), ("product_tmpl_id", LONG), ("name", LONG), ("min_qty", QTY), ("price", COST),
    ("delay", INT), ("x_vendor_status", STR), ("product_name", STR), ("product_code", STR),
    ("qty_box", QTY), ("create_date", TS),
)

PURCHASE_ORDER_LINE = _schema(
    ("id", LONG), ("order_id", LONG), ("product_id", LONG), ("price_unit", COST),
    ("product_uom_qty", QTY), ("qty_received", QTY), ("state", STR), ("write_date", TS),
    ("date_planned", TS),
)

STOCK_MOVE = _schema(
    ("id", LONG), ("product_id", LONG), ("product_uom_qty", QTY), ("price_unit", COST),
    ("date", TS), ("state", STR), ("reference", STR), ("origin", STR), ("location_id", LONG),
    ("location_dest_id", LONG),
)

STOCK_QUANT = _schema(
    ("id", LONG), ("product_id", LONG), ("location_id", LONG), ("company_id", LONG),
    ("quantity", QTY), ("reserved_quantity", QTY), ("in_date", TS),
)

X_MARKETPLACE_SKU = _schema(
    ("id", LONG), ("channel", STR), ("x_name", STR), ("x_fee", RATE), ("x_fee_fba", MONEY),
    ("x_item_id", STR), ("create_date", TS),
)

SALE_ORDER = _schema(
    ("id", LONG), ("name", STR), ("partner_id", LONG), ("state", STR), ("date_order", TS),
    ("x_marketplace_name", STR), ("x_marketplace_id", STR), ("x_customer_delivery_paid", MONEY),
    ("x_marginality", STR), ("x_percent_marg", DoubleType()), ("validity_date", TS),
    ("expected_date", TS), ("commitment_date", TS), ("x_feed_order_id", LONG),
    ("x_shipping_method", STR), ("x_signature", BOOL), ("x_reason", STR), ("note", STR),
    ("write_date", TS),
)

SALE_ORDER_LINE = _schema(
    ("id", LONG), ("order_id", LONG), ("order_partner_id", LONG), ("product_id", LONG),
    ("name", STR), ("is_delivery", BOOL), ("price_unit", MONEY), ("price_total", MONEY),
    ("product_uom_qty", QTY), ("route_id", LONG), ("x_order_sku", STR), ("x_unit_cost_stock", COST),
    ("x_fee", RATE), ("x_fba_fee", MONEY), ("customer_lead", INT), ("x_amazon_order_item_id", STR),
    ("create_date", TS),
)

DELIVERY_PRICES = _schema(
    ("id", LONG), ("sale_id", LONG), ("delivery_name", STR), ("delivery_price", MONEY),
    ("half_price", MONEY), ("create_date", TS),
)

SHIP_TO = StructType([
    StructField(name, STR, True)
    for name in ("name", "phone", "street1", "street2", "city", "state", "postalCode", "country",
                 "addressVerified")
])

FEED_ITEM = StructType([
    StructField("lineItemKey", STR, True),
    StructField("sku", STR, True),
    StructField("name", STR, True),
    StructField("quantity", INT, True),
    StructField("unitPrice", MONEY, True),
])

ORDER_FEED = _schema(
    ("orderId", LONG), ("orderNumber", STR), ("orderDate", STR), ("modifyDate", STR),
    ("shipByDate", STR), ("orderStatus", STR), ("customerEmail", STR), ("orderTotal", MONEY),
    ("shippingAmount", MONEY), ("requestedShippingService", STR), ("tagIds", ArrayType(LONG)),
    ("advancedOptions", StructType([StructField("storeId", LONG, True)])), ("shipTo", SHIP_TO),
    ("items", ArrayType(FEED_ITEM)), ("received_at", TS),
)

X_BRANDS = _schema(("id", LONG), ("x_name", STR), ("x_short_name", STR))

X_BRAND_MAPPING = _schema(("id", LONG), ("x_brand", LONG), ("x_name", STR))

VENDOR_PRICE_SHEET = _schema(
    ("row_no", LONG), ("vendor", STR), ("brand", STR), ("part_number", STR), ("name", STR), ("weight", QTY),
    ("x_length", QTY), ("x_width", QTY), ("x_height", QTY), ("delay", INT), ("qty_multiple", DoubleType()), ("price", COST),
    ("x_map_price", MONEY), ("product_name", STR), ("product_code", STR), ("x_upc", STR),
)

NEW_PRODUCT_SHEET = _schema(
    ("row_no", LONG), ("vendor", STR), ("brand", STR), ("part_number", STR), ("name", STR), ("weight", QTY),
    ("x_length", QTY), ("x_width", QTY), ("x_height", QTY), ("qty_box", QTY), ("price", COST),
    ("x_map_price", MONEY), ("barcode", STR),
)

ERP_SCHEMAS: dict[str, StructType] = {
    "res_country_state": RES_COUNTRY_STATE,
    "res_partner": RES_PARTNER,
    "product_template": PRODUCT_TEMPLATE,
    "product_supplierinfo": PRODUCT_SUPPLIERINFO,
    "purchase_order_line": PURCHASE_ORDER_LINE,
    "stock_move": STOCK_MOVE,
    "stock_quant": STOCK_QUANT,
    "x_marketplace_sku": X_MARKETPLACE_SKU,
    "sale_order": SALE_ORDER,
    "sale_order_line": SALE_ORDER_LINE,
    "delivery_prices": DELIVERY_PRICES,
    "order_feed": ORDER_FEED,
    "x_brands": X_BRANDS,
    "x_brand_mapping": X_BRAND_MAPPING,
    "vendor_price_sheet": VENDOR_PRICE_SHEET,
    "new_product_sheet": NEW_PRODUCT_SHEET,
}

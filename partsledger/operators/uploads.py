"""Uploaded sheets applied to the catalog through the brand tables.

A sheet names a brand by its full name; its short code and the part number up to the first dot make
the product's code. A row reaches a product that is active and has an offer from a vendor on file.
Blank cells change nothing, and of several rows the last one with a value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsledger.functions import rules
from partsledger.operators.catalog import set_multiples
from partsledger.sources.erp import ErpTables
from partsledger.sources.sinks import apply_patch, hashed_id

#: Sheet columns that a row writes to the product and to its vendor's offer under the same names.
PRODUCT_CELLS = ("name", "x_map_price", "weight", "x_length", "x_width", "x_height", "x_upc")
OFFER_CELLS = ("price", "delay", "product_name", "product_code")


def brand_directory(brands: DataFrame, aliases: DataFrame, name: str | None = None) -> DataFrame:
    """(brand, codes): every brand name with its short code, then its aliases as they were entered.

    Of rows that share a name the highest id counts. ``name`` keeps one brand, matched exactly.
    """
    if name is not None:
        brands = brands.where(F.col("x_name") == name)
    latest = brands.groupBy("x_name").agg(F.max(F.struct("id", "x_short_name")).alias("b"))
    entered = aliases.groupBy(F.col("x_brand").alias("brand_id")).agg(
        F.array_sort(F.collect_list(F.struct("id", "x_name"))).alias("entered"))
    codes = F.concat(F.array("b.x_short_name"),
                     F.coalesce(F.col("entered.x_name"), F.array().cast("array<string>")))
    return (latest.join(entered, F.col("b.id") == F.col("brand_id"), "left")
            .select(F.col("x_name").alias("brand"), codes.alias("codes")))


def _without_blanks(sheet: DataFrame) -> DataFrame:
    return sheet.select(*(F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                          for c, t in sheet.dtypes))


def with_codes(sheet: DataFrame, brands: DataFrame) -> DataFrame:
    """The sheet's rows of known brands with ``code``, ``brand_id`` and ``brand_code``; blank cells are NULL."""
    known = brands.groupBy(F.col("x_name").alias("brand")).agg(F.min(F.struct("id", "x_short_name")).alias("b"))
    code = F.concat("b.x_short_name", F.lit("-"), F.split_part("part_number", F.lit("."), F.lit(1)))
    return (_without_blanks(sheet).join(known, "brand").withColumn("code", code).where("code is not null")
            .withColumns({"brand_id": F.col("b.id"), "brand_code": F.col("b.x_short_name")}).drop("b"))


#: Columns that the operators of ``catalog`` know by other names.
CATALOG_NAMES = {"x_length": "length", "x_width": "width", "x_height": "height", "delay": "lead_time",
                 "x_map_price": "map_price", "product_name": "vendor_product_name",
                 "product_code": "vendor_product_code", "x_upc": "upc"}


def for_catalog(sheet: DataFrame, brands: DataFrame) -> DataFrame:
    """The sheet as the operators of ``catalog`` read one: brands by short code, rows of unknown ones left out."""
    return (with_codes(sheet, brands).withColumn("brand", F.col("brand_code")).withColumn("file", F.lit(""))
            .drop("code", "brand_id", "brand_code").withColumnsRenamed(CATALOG_NAMES))


def vendor_offers(tables: ErpTables) -> DataFrame:
    """(offer_id, product_tmpl_id, vendor, primary) of offers whose vendor is on file."""
    partners = tables.res_partner.select(F.col("id").alias("vendor_id"), F.col("name").alias("vendor"))
    return (tables.product_supplierinfo.select(
        F.col("id").alias("offer_id"), "product_tmpl_id", F.col("name").alias("vendor_id"),
        F.coalesce(F.col("x_vendor_status") == "primary", F.lit(False)).alias("primary"))
        .join(partners, "vendor_id").drop("vendor_id"))


def offered_products(tables: ErpTables) -> DataFrame:
    """(code, product_tmpl_id): per code the lowest active template with an offer on file."""
    offered = vendor_offers(tables).select(F.col("product_tmpl_id").alias("id"))
    return (tables.product_template.where(F.col("active") & F.col("default_code").isNotNull())
            .join(offered, "id", "left_semi")
            .groupBy(F.col("default_code").alias("code")).agg(F.min("id").alias("product_tmpl_id")))


def new_products(sheet: DataFrame, tables: ErpTables) -> tuple[DataFrame, DataFrame]:
    """(new templates, new offers) for sheet rows whose product is not offered yet.

    Each code is created once, from its first row; its offer comes from the first row whose vendor is
    on file, and there is none if no vendor is.
    """
    fresh = with_codes(sheet, tables.x_brands).join(offered_products(tables), "code", "left_anti")
    product_id = hashed_id("product_template", F.col("code"))
    cells = ("name", "part_number", "brand_id", "brand_code", "weight", "x_length", "x_width", "x_height",
             "x_map_price", "barcode")
    templates = fresh.groupBy("code").agg(F.min(F.struct("row_no", *cells)).alias("r")).select(
        product_id.alias("id"), F.col("code").alias("default_code"), "r.name", F.lit(True).alias("active"),
        F.lit(rules.STOCK_COMPANY).cast("bigint").alias("company_id"), F.lit("product").alias("type"),
        F.array(F.lit(rules.DROPSHIP_ROUTE).cast("bigint")).alias("route_ids"), F.col("r.brand_id").alias("x_brand"),
        F.col("r.brand_code").alias("x_brand_short"), F.col("r.part_number").alias("x_part_number"), "r.weight",
        "r.x_length", "r.x_width", "r.x_height", "r.x_map_price", "r.barcode")
    partners = tables.res_partner.groupBy(F.col("name").alias("vendor")).agg(F.min("id").alias("vendor_id"))
    first = F.min(F.struct("row_no", "vendor_id", "price", "qty_box")).alias("r")
    offers = fresh.join(partners, "vendor").groupBy("code").agg(first).select(
        hashed_id("product_supplierinfo", F.col("code"), F.col("r.vendor_id")).alias("id"),
        product_id.alias("product_tmpl_id"), F.col("r.vendor_id").alias("name"), "r.price", "r.qty_box",
        F.col("code").alias("default_code"), "r.row_no")
    return templates, offers


def vendor_sheet(sheet: DataFrame, tables: ErpTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(templates, offers, reached) after a vendor's price sheet.

    A row sets its product's fields, and price, lead time and names of the offers of its own vendor.
    If such an offer is a primary one, the price also becomes the standard price and the reorder
    multiple goes to the product's first reorder rule. ``reached`` lists the products by id.
    """
    rows = with_codes(sheet, tables.x_brands).join(offered_products(tables), "code")
    own = rows.join(vendor_offers(tables), ["product_tmpl_id", "vendor"])
    primary = own.where("primary").select("product_tmpl_id", "row_no", "price", "qty_multiple").distinct()

    fields = rows.select(F.col("product_tmpl_id").alias("id"), "row_no", *PRODUCT_CELLS).unionByName(
        primary.select(F.col("product_tmpl_id").alias("id"), "row_no", F.col("price").alias("standard_price")),
        allowMissingColumns=True)
    multiples = primary.where("qty_multiple is not null").select(
        "product_tmpl_id", F.lit(0).alias("pos"), "qty_multiple", F.lit("").alias("file"), "row_no")
    templates = set_multiples(apply_patch(tables.product_template, fields, ["id"], ["row_no"]), multiples)

    def spaced(name: str) -> Column:
        return F.translate(name, "'\"", "  ").alias(name)

    cells = own.select(F.col("offer_id").alias("id"), "row_no",
                       *(spaced(c) if c == "product_name" else F.col(c) for c in OFFER_CELLS))
    offers = apply_patch(tables.product_supplierinfo, cells, ["id"], ["row_no"])
    return templates, offers, rows.select(F.col("product_tmpl_id").alias("id")).distinct()


def uploaded_products(templates: DataFrame, offers: DataFrame, reached: DataFrame) -> DataFrame:
    """The reached products as they are after an upload, each with all its offers by id."""
    nested = offers.join(reached.withColumnRenamed("id", "product_tmpl_id"), "product_tmpl_id", "left_semi").groupBy(
        "product_tmpl_id").agg(F.array_sort(F.collect_list(F.struct("id", *OFFER_CELLS))).alias("offers"))
    return (templates.join(reached, "id", "left_semi").withColumnRenamed("id", "product_tmpl_id")
            .join(nested, "product_tmpl_id", "left")
            .select("product_tmpl_id", *PRODUCT_CELLS, "standard_price",
                    F.try_element_at("orderpoints", F.lit(1))["qty_multiple"].alias("qty_multiple"), "offers"))

"""Marketplace SKU grammar: ``[version-]brand-part[-Qn]-supplier[-digits]``.

The SKU is split on '-' and tokens are consumed by position, so a repeated
token never removes the wrong one. Parsing is integer index arithmetic over
the token array. Everything runs on the JVM side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsledger.functions.rules import SKU_VERSIONS

SKU_FIELDS = ("version", "brand", "part", "case_qty", "supplier", "product_ref", "valid")


def sku_struct(sku: Column, versions: tuple[str, ...] = SKU_VERSIONS) -> Column:
    """A struct of the SKU's fields (see :data:`SKU_FIELDS`).

    Each stage is a ``transform`` over a one-element array, so its result is a
    lambda variable that later stages read instead of recomputing: the
    expression tree stays linear and every stage runs once per row.
    """
    def stage(prev: Column, build) -> Column:
        return F.transform(prev, build)

    digits = r"^[0-9]+$"
    s0 = F.array(F.split(sku, "-", -1))
    s1 = stage(s0, lambda tok: F.struct(
        tok.alias("tok"), F.coalesce(F.size(tok), F.lit(0)).alias("n"),
        F.when(F.try_element_at(tok, F.lit(1)).isin(list(versions)), 1).otherwise(0).alias("v")))
    s2 = stage(s1, lambda x: F.struct(
        x["tok"].alias("tok"), x["n"].alias("n"), x["v"].alias("v"),
        F.when((x["n"] - x["v"] >= 1)
               & F.coalesce(F.try_element_at(x["tok"], F.greatest(x["n"], F.lit(1))).rlike(digits), F.lit(False)), 1)
        .otherwise(0).alias("r")))
    s3 = stage(s2, lambda x: F.struct(
        x["tok"].alias("tok"), x["n"].alias("n"), x["v"].alias("v"), x["r"].alias("r"),
        F.when(x["n"] - x["v"] - x["r"] >= 2,
               F.try_element_at(x["tok"], F.greatest(x["n"] - x["r"] - 1, F.lit(1)))).alias("ct")))
    s4 = stage(s3, lambda x: F.struct(
        x["tok"].alias("tok"), x["n"].alias("n"), x["v"].alias("v"), x["r"].alias("r"), x["ct"].alias("ct"),
        F.when(F.coalesce((F.length(x["ct"]) <= 4) & F.substring(x["ct"], 1, 1).isin("q", "Q"), F.lit(False)), 1)
        .otherwise(0).alias("c")))

    def fields(x: Column) -> Column:
        rest_len = x["n"] - x["v"] - x["r"] - 1 - x["c"]
        brand_len = F.when(sku.contains("W-R-"), 2).otherwise(1)
        case_digits = F.substring(x["ct"], 2, 4)
        case_ok = (x["c"] == 0) | F.coalesce(case_digits.rlike(digits), F.lit(False))
        case_qty = F.when(x["c"] == 1, case_digits.try_cast("int")).otherwise(F.lit(1))
        brand = F.when(rest_len >= brand_len, F.array_join(F.slice(x["tok"], x["v"] + 1, brand_len), "-"))
        part = F.when(rest_len > brand_len, F.array_join(
            F.slice(x["tok"], x["v"] + 1 + brand_len, F.greatest(rest_len - brand_len, F.lit(1))), "-"))
        supplier = F.when(x["n"] - x["v"] - x["r"] >= 1,
                          F.try_element_at(x["tok"], F.greatest(x["n"] - x["r"], F.lit(1))))
        ref = F.when(x["r"] == 1, F.try_element_at(x["tok"], F.greatest(x["n"], F.lit(1))).try_cast("bigint"))
        version = F.when(x["v"] == 1, F.try_element_at(x["tok"], F.lit(1)))
        return F.struct(version.alias("version"), brand.alias("brand"), part.alias("part"),
                        case_qty.alias("case_qty"), case_ok.alias("case_ok"), supplier.alias("supplier"),
                        ref.alias("product_ref"))

    s5 = stage(s4, fields)

    def checked(x: Column) -> Column:
        valid = F.coalesce((x["brand"] != "") & (x["part"] != "") & x["case_ok"] & x["case_qty"].isNotNull(),
                           F.lit(False))
        return F.struct(*[F.when(valid, x[f]).alias(f) for f in SKU_FIELDS if f != "valid"], valid.alias("valid"))

    parsed = F.try_element_at(stage(s5, checked), F.lit(1))
    return F.when(sku.isNotNull(), parsed).otherwise(F.struct(
        *[F.lit(None).cast(t).alias(f) for f, t in zip(SKU_FIELDS[:-1], ("string", "string", "string", "int",
                                                                          "string", "bigint"))],
        F.lit(False).alias("valid")))


def with_sku_parts(df: DataFrame, column: str = "sku", prefix: str = "",
                   versions: tuple[str, ...] = SKU_VERSIONS) -> DataFrame:
    """Adds version, brand, part, case_qty, supplier, product_ref and valid
    (each name with ``prefix``) parsed from ``column``.

    Invalid SKUs (NULL, empty brand or part, or a case token that is not a
    number) get NULL in every field and ``valid`` false.
    """
    parsed = df.withColumn("_sku", sku_struct(F.col(column), versions))
    out = parsed.select("*", *[F.col("_sku")[f].alias(prefix + f) for f in SKU_FIELDS])
    return out.drop("_sku")


def parse_skus(skus: DataFrame, column: str = "sku") -> DataFrame:
    """Adds version, brand, part, case_qty, supplier, product_ref and valid to a table of SKUs."""
    return with_sku_parts(skus, column)

"""Customer records: finding the same person under several partner ids.

Partners are linked through a shared normalised email or phone: each partner to
the first partner of every contact it has. Groups are the connected components
of these links, however long their chains are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsledger.operators.components import connected_components


def normalized_email(email: Column) -> Column:
    e = F.lower(F.trim(email))
    return F.when(e != "", e)


def normalized_phone(phone: Column) -> Column:
    """Digits of the phone before ' ext.', without a leading 1 on 11 digits;
    NULL unless at least 10 digits remain."""
    digits = F.regexp_replace(F.split_part(phone, F.lit(" ext."), F.lit(1)), r"[^0-9]", "")
    trimmed = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(trimmed) >= 10, trimmed)


def contact_links(partners: DataFrame) -> DataFrame:
    """(partner_id, contact) edges; a contact is a tagged email or phone."""
    emails = partners.select(F.col("id").alias("partner_id"),
                             F.concat(F.lit("e:"), normalized_email(F.col("email"))).alias("contact"))
    phones = partners.select(F.col("id").alias("partner_id"),
                             F.concat(F.lit("p:"), normalized_phone(F.col("phone"))).alias("contact"))
    return emails.unionByName(phones).where(F.col("contact").isNotNull()).distinct()


def duplicate_customers(partners: DataFrame) -> DataFrame:
    """One row per partner in a group of two or more: partner_id, group_id
    (lowest partner id of the group) and the group's size."""
    links = contact_links(partners).where(F.col("partner_id").isNotNull())
    first = links.groupBy("contact").agg(F.min("partner_id").alias("v"))
    groups = connected_components(links.join(first, "contact").select(F.col("partner_id").alias("u"), "v"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("partner_id"), F.col("component").alias("group_id"), "size")


def merged_partners(partners: DataFrame, groups: DataFrame) -> DataFrame:
    """One row for each group of ``duplicate_customers``, and for each partner in none: the lowest id and its name,
    the email and phone of the lowest id that has one, and the number of records."""
    def first_filled(column: str) -> Column:
        filled = F.when(~F.col(column).rlike(r"^\s*$"), F.col("id"))
        return F.coalesce(F.min_by(column, filled), F.min_by(column, "id")).alias(column)

    rows = partners.select("id", "name", "email", "phone").join(
        groups.select(F.col("partner_id").alias("id"), "group_id"), "id", "left")
    return rows.groupBy(F.coalesce("group_id", "id").alias("partner_id")).agg(
        F.min_by("name", "id").alias("name"), first_filled("email"), first_filled("phone"), F.count("*").alias("records"))


def moved_references(rows: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """(id, ``column``): the rows that refer to a partner which is merged into another, with that one."""
    moved = groups.where("partner_id <> group_id").select(F.col("partner_id").alias(column), "group_id")
    return rows.select("id", column).join(moved, column).select("id", F.col("group_id").alias(column))

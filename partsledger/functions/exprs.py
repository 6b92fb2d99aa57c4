"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed timestamps look like 2023-01-24T20:54:33.0000000; the fraction is dropped.
FEED_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def feed_timestamp(text: Column) -> Column:
    """Feed text timestamp read as ``YYYY-MM-DDTHH:MM:SS`` (fraction dropped),
    NULL when the text before the first '.' does not have that shape or is not
    a real date."""
    head = F.split_part(text, F.lit("."), F.lit(1))
    return F.when(head.rlike(FEED_TS_PATTERN), head.try_cast("timestamp_ntz"))


def blank_to_null(col: Column) -> Column:
    """NULL for NULL, empty, all-space or the text 'None'."""
    trimmed = F.trim(col)
    return F.when((trimmed == "") | (trimmed == "None"), F.lit(None)).otherwise(col)


def first_variant(variant_ids: Column) -> Column:
    """The lowest variant id of a template (its first variant)."""
    return F.array_min(variant_ids)


def is_true(col: Column) -> Column:
    """Three-valued flag tested for TRUE; NULL counts as not true."""
    return F.coalesce(col, F.lit(False))


def not_true(col: Column) -> Column:
    """TRUE when the flag is FALSE or NULL."""
    return ~F.coalesce(col, F.lit(False))

"""Rejecting bad orders with reasons, so that the others proceed.

A check is a reason and a condition over rows. Conditions look at values that are worked out wide and cast
with ``try_cast``, so a value that a job can't handle becomes a reason for its order and never an error that
ends the job. Only rows that fail a check are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsledger.functions.exprs import is_true

OUT_OF_RANGE = "value out of range"

Checks = Mapping[str, Column]


def too_wide(value: Column, dtype: str) -> Column:
    """Whether a number is there but does not fit the type it is to be stored as."""
    return value.isNotNull() & value.try_cast(dtype).isNull()


def reasons_of(checks: Checks) -> Column:
    """The reasons that hold for a row, sorted. A condition that is NULL doesn't hold."""
    return F.array_sort(F.array_compact(F.array(*(F.when(is_true(failed), F.lit(reason))
                                                  for reason, failed in checks.items()))))


def rejected_orders(*checked: tuple[DataFrame, Checks], key: str = "order_id") -> DataFrame:
    """(key, reasons): the orders with a row that fails a check, in any of several tables, with all reasons."""
    failed = [rows.select(key, F.explode(reasons_of(checks)).alias("reason")) for rows, checks in checked]
    return reduce(DataFrame.unionByName, failed).groupBy(key).agg(F.array_sort(F.collect_set("reason")).alias("reasons"))


def quarantine_orders(rows: DataFrame, checks: Checks, key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected orders): one bad row withholds all rows of its order."""
    rejected = rejected_orders((rows, checks), key=key)
    return rows.join(rejected, key, "left_anti"), rejected

"""Record search by (field, operator, value) conditions, as the ERP's record
lookups are written, turned into Column predicates.

Supported operators: '=', '!=', '>', '>=', '<', '<=', 'in', 'not in', '=?'
(passes when the value is unset), 'ilike' (case-insensitive substring),
'=ilike' (case-insensitive pattern with % and _ as given), 'like', and
'contains' for list membership on array fields. Conditions are ANDed. A NULL
cell meets none of them but an unset '=?' and '=' NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _escape_like(text: str) -> str:
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def condition(field: str, op: str, value) -> Column:
    col = F.col(field)
    if op == "=":
        return col.isNull() if value is None else col == F.lit(value)
    if op == "!=":
        return col.isNotNull() if value is None else col != F.lit(value)
    if op in (">", ">=", "<", "<="):
        return {">": col > value, ">=": col >= value, "<": col < value, "<=": col <= value}[op]
    if op == "in":
        return col.isin(list(value))
    if op == "not in":
        return ~col.isin(list(value))
    if op == "=?":
        return F.lit(True) if value is None or value is False else col == F.lit(value)
    if op == "ilike":
        return F.lower(col).contains(str(value).lower())
    if op == "=ilike":
        return col.ilike(str(value))
    if op == "like":
        return col.like(f"%{_escape_like(str(value))}%")
    if op == "contains":
        return F.coalesce(F.array_contains(col, F.lit(value)), F.lit(False))
    raise ValueError(f"unknown operator {op!r}")


def search_records(df: DataFrame, conditions: Iterable[tuple[str, str, object]],
                   fields: Sequence[str] | None = None, order: Sequence[str] | None = None,
                   limit: int | None = None) -> DataFrame:
    """Rows of ``df`` meeting every condition, projected on ``fields``.

    ``order`` and ``limit`` together keep the first ``limit`` rows in that
    order (a top-k, not a sample)."""
    out = df
    for field, op, value in conditions:
        out = out.where(condition(field, op, value))
    if order:
        cols = [F.col(c[1:]).desc() if c.startswith("-") else F.col(c).asc() for c in order]
        out = out.orderBy(*cols)
    if limit is not None:
        if not order:
            raise ValueError("a limit needs an order, so that the rows kept are defined")
        out = out.limit(limit)
    return out.select(*fields) if fields else out


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``order`` (prefix a column with '-' for
    descending). Tasks keep one row per key before the shuffle."""
    first = Window.partitionBy(*keys).orderBy(*(F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in order))
    return df.withColumn("_nth", F.row_number().over(first)).where("_nth = 1").drop("_nth")

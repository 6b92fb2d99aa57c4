"""Small hand-built ERP snapshots for worked examples.

Rows are given as dicts; missing columns are NULL. Every value here is made
up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from partsledger.sources.erp import ErpTables
from partsledger.sources.schemas import ERP_SCHEMAS

T0 = dt.datetime(2024, 6, 1, 12, 0, 0)


def D(x) -> Decimal:
    return Decimal(str(x))


def frame(spark: SparkSession, table: str, rows: list[dict]):
    schema = ERP_SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def snapshot(spark: SparkSession, **tables: list[dict]) -> ErpTables:
    """A bundle holding the given tables; tables not given are empty."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in ERP_SCHEMAS}
    return ErpTables(spark, None, frames)

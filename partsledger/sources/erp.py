"""Scanning the ERP snapshot.

A snapshot is a folder holding one Parquet dataset per table
(``<folder>/<table>.parquet``). :class:`ErpTables` is the bundle every job
takes: it opens each table lazily with its declared schema, and lets a caller
swap a table for another DataFrame (a stream batch, a fresh snapshot, a test
fixture) without touching the job code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partsledger.sources.schemas import ERP_SCHEMAS
from partsledger.sources.versions import read_version


def scan_erp_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one ERP table from ``source`` with its declared schema.

    Parquet keeps column pruning and predicate pushdown, so a job that needs
    three columns of ``sale_order_line`` reads three columns.
    """
    return read_version(spark, f"{source.rstrip('/')}/{table}.parquet", ERP_SCHEMAS[table])


class ErpTables:
    """Lazily opened ERP tables of one snapshot folder, with optional overrides: other DataFrames, or other
    folders that hold newer versions of some tables."""

    def __init__(self, spark: SparkSession, source: str | None = None,
                 overrides: dict[str, DataFrame] | None = None, folders: dict[str, str] | None = None):
        self.spark = spark
        self.source = source
        self._given: dict[str, DataFrame] = dict(overrides or {})
        self._folders: dict[str, str] = dict(folders or {})
        self._frames: dict[str, DataFrame] = dict(self._given)

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in ERP_SCHEMAS:
            raise AttributeError(table)
        frames = self.__dict__["_frames"]
        if table not in frames:
            folder = self._folders.get(table, self.source)
            if folder is None:
                raise AttributeError(f"table {table!r} was not supplied")
            frames[table] = scan_erp_table(self.spark, folder, table)
        return frames[table]

    def stored(self, table: str) -> bool:
        """Whether the table is as it lies in a folder, so that a new version can share its files."""
        return table not in self._given

    def replace(self, **tables: DataFrame) -> "ErpTables":
        """A new bundle sharing this one's tables except those given."""
        return ErpTables(self.spark, self.source, self._given | tables, self._folders)

    def moved(self, folder: str, *tables: str) -> "ErpTables":
        """A new bundle that reads the named tables in ``folder``."""
        given = {name: frame for name, frame in self._given.items() if name not in tables}
        return ErpTables(self.spark, self.source, given, self._folders | dict.fromkeys(tables, folder))

    def reopened(self) -> "ErpTables":
        """The same tables as their folders hold them now."""
        return ErpTables(self.spark, self.source, self._given, self._folders)


def load_tables(spark: SparkSession, source: str) -> ErpTables:
    return ErpTables(spark, source)

"""Landed order-feed documents.

The shipping platform's orders land as JSON (one document per line) or
Parquet files; they are read with the declared nested schema, never inferred.
A line that is no such document is kept with its file and text, so that the
documents read and those left out add up to the lines landed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from partsledger.functions.rules import FEED_STORES
from partsledger.sources.schemas import ORDER_FEED

# Landing timestamps keep microseconds (the JSON default keeps milliseconds).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
#: The text of a line that could not be read as a document.
UNREADABLE = "unreadable"


def landed_documents(lines: DataFrame) -> DataFrame:
    """Feed documents of landed JSON ``lines`` (column value), with the line's ``file`` and, where it is no document
    or a field has another type than declared, its text in ``unreadable``. Blank lines are left out."""
    schema = StructType([*ORDER_FEED.fields, StructField(UNREADABLE, StringType())])
    document = F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": UNREADABLE,
                                             "timestampNTZFormat": TIMESTAMP_FORMAT})
    return (lines.where(F.trim("value") != "")
            .select(document.alias("document"), F.col("_metadata.file_path").alias("file")).select("document.*", "file"))


def scan_order_feed(spark: SparkSession, path: str | Sequence[str], status: str | None = "awaiting_shipment",
                    stores: Sequence[int] | None = FEED_STORES, fmt: str = "json") -> DataFrame:
    """Feed documents in the given stores with the given status (None keeps all)."""
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "json":
        docs = landed_documents(spark.read.text(paths)).where(F.col(UNREADABLE).isNull()).drop(UNREADABLE, "file")
    else:
        docs = spark.read.schema(ORDER_FEED).parquet(*paths)
    if status is not None:
        docs = docs.where(F.col("orderStatus") == status)
    if stores is not None:
        docs = docs.where(F.col("advancedOptions.storeId").isin(list(stores)))
    return docs


def unreadable_documents(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """(file, unreadable): the landed JSON lines that ``scan_order_feed`` leaves out, for repair."""
    lines = spark.read.text(path if isinstance(path, str) else list(path))
    return landed_documents(lines).where(F.col(UNREADABLE).isNotNull()).select("file", UNREADABLE)


def land_as_json(feed: DataFrame, path: str) -> str:
    """Writes feed documents as JSON lines (the landing format)."""
    feed.write.mode("errorifexists").option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path)
    return path

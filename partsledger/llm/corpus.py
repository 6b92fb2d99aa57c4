"""Reading corpus tables: one Parquet dataset per table, ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")

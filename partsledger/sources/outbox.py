"""Outboxes: JSON documents for other systems, each asked for once.

Every run first records the documents that are new, each under a digest of what identifies it and of its text,
and then writes them to ``requests`` for the sender, one to a line. A repeated run finds them recorded and adds none; a run that
stopped between the two steps is completed by the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.session import hadoop_path

RECORD = "key string, document string, run string"


def _runs(spark: SparkSession, folder: str) -> set[str]:
    """Names of the complete folders in ``folder``."""
    files, place = hadoop_path(spark, folder)
    if not files.exists(place):
        return set()
    names = [status.getPath().getName() for status in files.listStatus(place)]
    return {name for name in names if files.exists(hadoop_path(spark, f"{folder}/{name}/_SUCCESS")[1])}


def recorded(spark: SparkSession, path: str) -> DataFrame:
    """(key, document, run) of everything that was ever put into the outbox at ``path``."""
    runs = sorted(_runs(spark, f"{path}/record"))
    return (spark.read.schema(RECORD).parquet(*(f"{path}/record/{run}" for run in runs)) if runs
            else spark.createDataFrame([], RECORD))


def put(documents: DataFrame, path: str, key: Sequence[str], column: str = "document") -> str:
    """Adds the JSON texts in ``column`` that the outbox at ``path`` has not had yet for their ``key``. NULL texts are
    left out."""
    spark, run = documents.sparkSession, uuid.uuid4().hex
    key_digest = F.sha2(F.to_json(F.struct(*key, column)), 256)
    asked = documents.select(key_digest.alias("key"), F.col(column).alias("document"), F.lit(run).alias("run"))
    new = (asked.where("document is not null").dropDuplicates(["key"])
           .join(recorded(spark, path).select("key"), "key", "left_anti"))
    new.write.parquet(f"{path}/record/{run}")
    for left in _runs(spark, f"{path}/record") - _runs(spark, f"{path}/requests"):
        rows = spark.read.schema(RECORD).parquet(f"{path}/record/{left}")
        rows.select("document").write.mode("overwrite").text(f"{path}/requests/{left}")
    return path

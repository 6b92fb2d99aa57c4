"""Dealing documents into shards of near equal size, copies of a text kept together.

Longest processing time first: units of work, largest first, each go to the shard with the least
load so far, which a heap supplies. A unit is a group of rows that must stay together. Groups
smaller than a ``bundles``-th of all bytes are first bundled by their hash, so at most
``2 * bundles`` units exist however large the corpus is; only they pass through the driver.

A group larger than an even share makes its shard larger than the others: it is never split.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.llm.corpus import corpus_table
from partsledger.session import materialize


def longest_first(sizes: list[int], n_shards: int) -> list[int]:
    """The shard of each size, largest size first to the least-loaded shard."""
    loads = [(0, shard) for shard in range(n_shards)]
    shards = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shards[i] = loads[0]
        heapq.heapreplace(loads, (load + sizes[i], shards[i]))
    return shards


def with_shards(items: DataFrame, n_shards: int, bundles: int = 10_000) -> DataFrame:
    """``items`` with a column ``shard``, 0 to ``n_shards`` - 1.

    ``items`` has ``unit`` (long; rows with equal values stay together, NULL counts as a value) and
    ``size`` (long, above zero). It is read three times, so pass a stored table.
    """
    spark = items.sparkSession
    items = items.withColumn("unit", F.coalesce("unit", F.lit(0)))
    total = items.agg(F.sum("size")).first()[0] or 0
    alone = F.col("size") > total / bundles
    groups = items.groupBy("unit").agg(F.sum("size").alias("size"))
    units = (groups.groupBy(F.when(alone, F.col("unit")).alias("unit"),
                            F.when(~alone, F.pmod("unit", F.lit(bundles))).alias("bundle"))
             .agg(F.sum("size").alias("size")).orderBy("unit", "bundle").collect())
    shards = longest_first([u.size for u in units], n_shards)
    of_unit = spark.createDataFrame([(u.unit, s) for u, s in zip(units, shards) if u.unit is not None],
                                    "unit long, unit_shard int")
    of_bundle = spark.createDataFrame([(u.bundle, s) for u, s in zip(units, shards) if u.unit is None],
                                      "bundle long, bundle_shard int")
    # Both lookups have at most ``bundles`` rows.
    return (items.withColumn("bundle", F.pmod("unit", F.lit(bundles)))
            .join(F.broadcast(of_unit), "unit", "left").join(F.broadcast(of_bundle), "bundle", "left")
            .withColumn("shard", F.coalesce("unit_shard", "bundle_shard"))
            .drop("unit_shard", "bundle_shard", "bundle"))


def with_slots(placed: DataFrame, id_column: str, runs: int = 256) -> DataFrame:
    """``placed`` with ``slot``, the row's gapless place in its shard from 0.

    Each shard is numbered in ``runs`` pieces that start where the one before ends, so a shard with
    a large share of all rows is not numbered by a single task.
    """
    placed = placed.withColumn("run", F.pmod(F.xxhash64(id_column), F.lit(runs)))
    starts = placed.groupBy("shard", "run").agg(F.count("*").alias("n")).selectExpr(
        "shard", "run", "sum(n) over (partition by shard order by run) - n as start")
    return (placed.selectExpr("*", f"row_number() over (partition by shard, run order by {id_column}) - 1 as place")
            .join(F.broadcast(starts), ["shard", "run"])  # at most a row for each shard and run
            .withColumn("slot", F.col("start") + F.col("place")).drop("run", "start", "place"))


def document_shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Shards of all documents with sizes near equal; documents with equal text share a shard.

    A document's size is its UTF-8 bytes plus 16 for its frame. A NULL text counts as an empty one.
    ``law`` says what the shards hold equal; shards are not grown later, so ``grown_shard`` is NULL.
    """
    text = F.coalesce("text", F.lit(""))
    items = corpus_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("unit"))
    placed = with_shards(materialize(items, "shard-items"), n_shards)
    return with_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))

"""Near-duplicate documents by SimHash: fingerprints that differ in at most two bits are linked.

Candidates come from pigeonring filtering. The 64 bits lie on a ring of five segments. If two
fingerprints differ in at most two bits, some chain of consecutive segments keeps its cumulative
differences within a proportional budget at every length: 0, 0, 1, 1, 2 bits. So its first two
segments are equal, which makes an ordinary join key; the longer prefixes prune what the join finds
before the full comparison.

A key that very many fingerprints share would give too many pairs. Those fingerprints are linked
through meeting points instead: a fingerprint reaches itself and all values one bit away, and two of
them reach a common value exactly if they differ in at most two bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.llm.corpus import corpus_table
from partsledger.operators.components import connected_components
from partsledger.session import materialize

MOST_BITS = 2
#: First bit and width of each segment of the ring.
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The text's fingerprint as a signed 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A bit is set if more
    than half of the shingles' hashes have it. A text of fewer words is one shingle; a text without
    words, or NULL, has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    bits, hashed = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for start in range(0, n, BLOCK):
        runs = zip(*(words[start + i:min(start + BLOCK, n) + i] for i in range(min(shingle, len(words)))))
        hashes = np.array([hashed(b" ".join(run), seed) for run in runs], "<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<i8")[0])


def fingerprints(text: str, shingle: int = 3) -> Column:
    """The fingerprints of the texts in column ``text``."""
    def hash_all(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(hash_all, "long")(text)


def _bits(value: Column | str, segment: int) -> Column:
    first, width = SEGMENTS[segment % len(SEGMENTS)]
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))


def _within_budget(a: Column, b: Column, start: Column) -> Column:
    """Whether every chain of segments from ``start`` on differs in few enough bits."""
    differ = [F.bit_count(_bits(a.bitwiseXOR(b), i)) for i in range(len(SEGMENTS))]
    ring = F.array(*differ, *differ)
    return F.forall(F.sequence(F.lit(3), F.lit(len(SEGMENTS))), lambda n: F.aggregate(
        F.slice(ring, start + 1, n), F.lit(0), lambda sum_, x: sum_ + x) * len(SEGMENTS) <= n * MOST_BITS)


def links(distinct: DataFrame, crowd: int = 256) -> DataFrame:
    """Edges (u, v) that connect exactly the fingerprints (column ``fp``, each once) that links of at
    most ``MOST_BITS`` bits connect; ends may also be meeting points. Keys shared by more than
    ``crowd`` fingerprints take the second way. The table is read several times: pass a stored one."""
    keys = distinct.select("fp", F.explode(F.array(*(
        F.struct(F.lit(i).alias("start"), (F.shiftleft(_bits("fp", i), 13) + _bits("fp", i + 1)).alias("key"))
        for i in range(len(SEGMENTS))))).alias("k")).select("fp", "k.*")
    shared = keys.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    candidates = materialize(keys.join(shared, ["start", "key"]), "ring-candidates")

    few = candidates.where(F.col("n") <= crowd)
    pairs = (few.withColumnRenamed("fp", "u").join(few.select("start", "key", F.col("fp").alias("v")), ["start", "key"])
             .where("u > v").where(_within_budget(F.col("u"), F.col("v"), F.col("start")))
             .where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= MOST_BITS).select("u", "v"))

    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -1 << 63).cast("long") for i in range(64)))
    reached = (candidates.where(F.col("n") > crowd).select("fp").distinct()
               .select(F.col("fp").alias("u"), F.explode(flips).alias("flip"))
               .select("u", F.col("u").bitwiseXOR(F.col("flip")).alias("v")))
    common = reached.groupBy("v").agg(F.count("*").alias("n")).where("n > 1").select("v")
    return pairs.unionByName(reached.join(common, "v").select("u", "v")).distinct()


def near_duplicates(hashed: DataFrame, name: Column | str = "doc_id") -> DataFrame:
    """``hashed`` (fp and any more; a stored table) with ``component_id``, the smallest ``name`` that
    links reach from the row. Equal fingerprints are linked, zero ones too."""
    distinct = materialize(hashed.groupBy("fp").agg(F.min(name).alias("first")), "fingerprints")
    linked = connected_components(links(distinct)).withColumnRenamed("node", "fp").join(distinct, "fp")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    groups = distinct.join(linked.join(lowest, "component").select("fp", "lowest"), "fp", "left").select(
        "fp", F.coalesce("lowest", "first").alias("component_id"))
    return hashed.join(groups, "fp")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    hashed = materialize(corpus_table(spark, folder, "documents").select("doc_id", fingerprints("text").alias("fp")),
                         "hashed")
    return near_duplicates(hashed).select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                                          "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest id stays.

    Rows are told apart by id and text, so an id used for two texts loses neither by mistake; of
    rows that repeat both, one stays.
    """
    key = F.xxhash64("text")
    hashed = materialize(docs.select("doc_id", key.alias("text_key"), fingerprints("text").alias("fp")), "hashed")
    row = F.struct("doc_id", "text_key")
    # Only rows that go or are repeated are listed; all others pass. Each row knows the first of its
    # group, so the rows of a large group need not meet.
    marks = materialize(
        near_duplicates(hashed, row).withColumn("stays", row.eqNullSafe(F.col("component_id")))
        .groupBy("doc_id", "text_key", "stays").agg(F.count("*").alias("n"))
        .where("not stays or n > 1").select(F.col("doc_id").alias("marked_id"), "text_key", "stays"), "marked")
    same = docs["doc_id"].eqNullSafe(marks["marked_id"]) & (key == marks["text_key"])
    again = docs.join(marks.where("stays"), same).select(docs["*"])
    return docs.join(marks.hint("merge"), same, "left_anti").unionByName(again.dropDuplicates(["doc_id", "text"]))

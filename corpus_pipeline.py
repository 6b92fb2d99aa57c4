"""From raw documents to packed training sequences.

Each stage gets what the one before it kept, stored as Parquet. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partsledger.llm.corpus import corpus_table
from partsledger.llm.packing import pack_documents
from partsledger.llm.quality import good_documents
from partsledger.llm.secrets import without_secrets
from partsledger.llm.simhash import one_of_each_group
from partsledger.session import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the rules reject go."""
    return good_documents(docs, corpus_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents stay, without the credentials in their texts."""
    return without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

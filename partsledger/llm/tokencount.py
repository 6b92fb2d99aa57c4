"""Token counts of texts, with huge ones encoded in overlapping chunks by many tasks.

A text may be encoded in parts where the encoding of the whole has a boundary anyway. A chunk that starts
anywhere may split its first words otherwise than the whole text does, but once a word of it starts where one
of the chunk before starts, both go on alike, since how a byte-level BPE splits a text at a place depends on
what follows only. So neighbouring chunks are spliced at the first word start that both have in their overlap.
Where they have none, as inside a very long word, the text is encoded again with a wider overlap.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsledger.llm.corpus import corpus_table
from partsledger.session import materialize

CHUNK = 1 << 16
OVERLAP = 1 << 10
#: Chunks that leave a task at once.
PARTS = 64
#: Words whose tokens a process remembers.
KNOWN = 1_000_000


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """One tokenizer for each process and file, and how far it looks ahead of a word's end: one letter, or a
    special token that may start there."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded, max([1, *(len(token.content) for token in loaded.get_added_tokens_decoder().values())])


@lru_cache(maxsize=2)
def counter(path: str) -> Callable[[str], int]:
    """Counts the tokens of a text.

    A word starts at every space that is alone between two letters or marks, so a text parts there. Each
    process encodes a part once and remembers its tokens, until it knows ``KNOWN`` parts.
    """
    encode, known = tokenizer(path)[0].encode_batch_fast, {}
    uneven = re.compile(r"^ | $| \s|\s ").search

    def count(text: str) -> int:
        first, *words = [text] if uneven(text) else text.split(" ")
        new = {*words}.difference(known)
        if len(known) + len(new) > KNOWN:
            known.clear()
            new = {*words}
        found = encode([first, *(" " + word for word in new)], add_special_tokens=False)
        known.update(zip(new, map(len, found[1:])))
        return len(found[0]) + sum(map(known.__getitem__, words))

    return count


def counted(texts: pd.Series, path: str) -> pd.Series:
    """Tokens of whole texts; a NULL text has none."""
    return pd.Series([counter(path)(text or "") for text in texts], dtype="int64")


def word_starts(text: str, path: str) -> tuple[list[tuple[int, int]], int]:
    """Where each word of ``text`` starts, with the number of tokens before it, and the number of all tokens."""
    found = tokenizer(path)[0].encode(text, add_special_tokens=False)
    words, offsets = found.word_ids, found.offsets
    return [(offsets[i][0], i) for i in range(len(words)) if not i or words[i] != words[i - 1]], len(words)


def chunk_counts(huge: DataFrame, path: str, chunk: int, overlap: int) -> DataFrame:
    """(row_id, n_tokens) of ``huge`` (row_id, text); n_tokens is NULL where two chunks share no word start."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row_id, text in zip(batch["row_id"], batch["text"]):
                end = max(1, len(text) - overlap)  # what is left after the last chunk belongs to it
                for places in batched(range(0, end, chunk), PARTS):
                    yield pd.DataFrame({"row_id": row_id, "at": places, "last": [at + chunk >= end for at in places], "part": [
                        text[at:None if at + chunk >= end else at + chunk + overlap] for at in places]})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ahead = tokenizer(path)[1]
        for batch in batches:
            rows = []
            for row_id, at, last, part in batch.itertuples(index=False):
                starts, n = word_starts(part, path)
                # Word starts of both overlaps, by their place in the whole text. Words at the very end of the
                # part may go on after it, so they prove nothing.
                head = {at + p: before for p, before in starts if p <= overlap}
                tail = {at + p: before for p, before in starts if chunk <= p <= len(part) - ahead}
                rows.append((row_id, at, n if last else None, head, {} if last else tail))
            yield pd.DataFrame(rows, columns=["row_id", "at", "rest", "head", "tail"]).astype({"rest": "Int64"})

    parts = huge.mapInPandas(cut, "row_id long, at long, last boolean, part string")
    encoded = parts.repartition("row_id", "at").mapInPandas(
        encode, "row_id long, at long, rest long, head map<long, long>, tail map<long, long>")
    following = Window.partitionBy("row_id").orderBy("at")
    seam = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys(F.lead("head").over(following))))
    seams = encoded.withColumn("seam", seam).withColumn("start", F.lag("seam").over(following))
    first = F.when(F.col("at") == 0, 0).otherwise(F.try_element_at("head", "start"))
    tokens = F.coalesce("rest", F.try_element_at("tail", "seam")) - first
    return seams.groupBy("row_id").agg(F.when(F.count(tokens) == F.count("*"), F.sum(tokens)).alias("n_tokens"))


def token_counts(docs: DataFrame, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` without its text, but with ``n_tokens``: as many as the tokenizer in file ``path`` gives for
    the whole ``text``, without added special tokens. A NULL text has none. A column of that name is replaced.

    Texts of more than ``chunk`` code points are encoded in chunks of that size. The file holds a byte-level
    BPE, as other kinds may look back.
    """
    others = [column for column in docs.columns if column not in ("text", "n_tokens")]
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    count = F.pandas_udf(lambda texts: counted(texts, path), "long")
    counts = docs.where(~long).select(*others, count("text").alias("n_tokens"))

    kept = [F.col(column).alias(f"kept_{i}") for i, column in enumerate(others)]
    huge = materialize(docs.where(long).select(*kept, "text", F.monotonically_increasing_id().alias("row_id")), "huge-texts")
    left = huge.select("row_id", "text")
    while not left.isEmpty():
        found = materialize(chunk_counts(left, path, chunk, overlap), "chunk-counts")
        counts = counts.union(huge.drop("text").join(found.where("n_tokens is not null"), "row_id").drop("row_id"))
        left = left.join(found.where("n_tokens is null"), "row_id", "left_semi")
        chunk, overlap = 8 * chunk, 8 * overlap
    return counts


def document_tokens(spark: SparkSession, folder: str, path: str | None = None, limit: int = 1024) -> DataFrame:
    """Size and token count of every document, and whether it has more than ``limit`` tokens. ``path``
    defaults to the byte-level BPE in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = corpus_table(spark, folder, "documents")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return token_counts(sized, path).select("*", (F.col("n_tokens") > limit).alias("over_limit"))

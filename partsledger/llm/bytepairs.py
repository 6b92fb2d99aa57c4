"""Byte-level BPE: encoding texts to token ids by ranked merges, and decoding ids to bytes.

A text is split by the vocabulary's pattern; each distinct piece is encoded once per process by
merging, again and again, the neighbouring pair of byte strings with the lowest rank. Decoding
concatenates the byte strings of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.llm.corpus import corpus_table

#: How the vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 500_000
NEVER = 1 << 32  # above every rank
LONG = 64  # bytes from which a heap finds the lowest rank faster


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece. Of pairs with the lowest rank the leftmost merges first."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG:
        return _merge_long(piece, ranks)
    parts = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [ranks.get(piece[i:i + 2], NEVER) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < NEVER:
        i = pairs.index(lowest)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], NEVER)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NEVER)
    return [ranks[part] for part in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with candidates in a heap, in little more than linear time."""
    n = len(piece)
    end = list(range(1, n + 1))  # where the part that starts at i ends; 0 once it is merged away
    before = list(range(-1, n))
    waiting: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and end[i] < n:
            rank = ranks.get(piece[i:end[end[i]]])
            if rank is not None:
                heapq.heappush(waiting, (rank, i, end[end[i]]))

    for i in range(n - 1):
        offer(i)
    while waiting:
        _, i, stop = heapq.heappop(waiting)
        if not end[i] or end[i] >= n or end[end[i]] != stop:
            continue  # one of the two parts has changed since
        end[end[i]], end[i] = 0, stop
        before[stop] = i
        offer(before[i])
        offer(i)
    return [ranks[piece[i:e]] for i, e in enumerate(end) if e]


class Codec:
    """Encodes and decodes with the ranks in a file of base64 byte strings and their ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
        self.pieces = {rank: piece for piece, rank in self.ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.loose = regex.compile(r"^ | $| \s|\s ").search
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        """Ids of a text by the pattern; pieces seen before are looked up."""
        pieces, found = self.split(text), []
        for piece in pieces:
            ids = self.known.get(piece)
            if ids is None:
                ids = array("I", merge(piece.encode(), self.ranks)).tobytes()
                if len(pieces) > 1:  # else the whole text is remembered, if it is a word
                    if len(self.known) >= CACHED:
                        self.known.clear()
                    self.known[piece] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit numbers, little-endian as on all common machines."""
        if self.loose(text):
            return self._ids(text)
        # Single spaces belong to what follows them, so the text splits there without the pattern.
        first, *words = text.split(" ")
        found, known = [self._ids(first)], self.words
        for word in words:
            ids = known.get(word)
            if ids is None:
                if len(known) >= CACHED:
                    known.clear()
                ids = known[word] = self._ids(" " + word)
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec for each process and file."""
    return Codec(path)


def encoded(text: str, path: str) -> Column:
    """Binary ids of the texts in column ``text``; a NULL text has none."""
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([codec(path).encode(t or "") for t in texts], dtype=object)

    return F.pandas_udf(encode, "binary")(text)


def decoded(ids: str, path: str) -> Column:
    """The bytes that the ids in a binary column stand for."""
    def decode(batch: pd.Series) -> pd.Series:
        return pd.Series([codec(path).decode(i or b"") for i in batch], dtype=object)

    return F.pandas_udf(decode, "binary")(ids)


def token_digests(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded
    bytes. ``path`` defaults to the multilingual ranks in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    def digest(texts: pd.Series) -> pd.DataFrame:
        ids = [codec(path).encode(t or "") for t in texts]
        return pd.DataFrame({"n_tokens": [len(i) // 4 for i in ids],
                             "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                             "decoded_sha256": [hashlib.sha256(codec(path).decode(i)).hexdigest() for i in ids]})

    digests = F.pandas_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return corpus_table(spark, folder, "documents").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")

"""Packing tokenized documents into as few fixed-length training sequences as possible.

Documents are cut into pieces only where they are longer than a sequence. Pieces are dealt at
random into groups of a bounded size, which tasks pack independently: best fit, longest first, then
a local search that exchanges pieces between all underfull sequences, so that full ones get fuller
and others empty, until no exchange is left; a group that needs no more sequences than its tokens
fill is done. A group wastes at most a few sequences in thousands by being packed on its own, so
packing by groups costs next to nothing.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.llm.corpus import corpus_table
from partsledger.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
WORD_CACHE = 1_500_000


@lru_cache(maxsize=1)
def word_encoder(path: str) -> Callable[[str], bytes]:
    """Encodes a text with the tokenizer in file ``path``, as little-endian 32-bit ids.

    The tokenizer drops white space and joins nothing across it, so a text's ids are those of its
    blank-separated parts; each process keeps the ids of about ``WORD_CACHE`` parts. Strings of
    special tokens are ordinary text.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    known = {"": b""}

    def split(part: str) -> tuple[str, str]:
        """A part as a word and the mark that ends it: the tokenizer parts letters (in lower case, which
        may end in an accent of its own) from marks, and ignores case."""
        ends = part[-1] in ".,;:!?" and part[-2:-1].lower()[-1:].isalpha()
        word, mark = (part[:-1], part[-1]) if ends else (part, "")
        return word.lower() if word.isascii() else word, mark

    def learn(parts: set[str]) -> None:
        halves = {part: split(part) for part in parts}
        new = list({half for both in halves.values() for half in both if half not in known})
        known.update((half, array("I", e.ids).tobytes())
                     for half, e in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)))
        known.update((part, known[word] + known[mark]) for part, (word, mark) in halves.items())

    def encode(text: str) -> bytes:
        parts = text.replace("\n", " ").split(" ")
        new = {part for part in parts if part not in known}
        if new:
            if len(known) > WORD_CACHE:
                known.clear()
                known[""] = b""
                new = set(parts) - {""}
            learn(new)
        return b"".join(map(known.__getitem__, parts))

    return encode


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Rows of ``PIECES`` for every document, and the piece's ids as binary if ``with_ids``.

    A document is its text's ids and ``end_id``; a NULL text is empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encode = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, n, at // 4, len(part) // 4, zlib.crc32(part), part)[:6 if with_ids else 5])
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in schema.split(", ")])

    # Ids travel as text, as numbers beside a NULL would be rounded.
    schema = PIECES.replace("doc_id long", "doc_id string") + ", ids binary" * with_ids
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest piece first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length << length
        if fitting:
            room = (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        if room > length:
            with_room[room - length].append(b)
            rooms |= 1 << room - length
    return bins


def _totals(members: list[int], lengths: np.ndarray) -> dict[int, list[int]]:
    """What a bin can give in an exchange, by total length: nothing, one of its pieces or two."""
    alike: dict[int, list[int]] = defaultdict(list)
    for i in members:
        alike[int(lengths[i])].append(i)
    found = {0: []} | {length: same[:1] for length, same in alike.items()}
    kinds = list(alike.items())
    for x, (length, same) in enumerate(kinds):
        if len(same) > 1:
            found.setdefault(2 * length, same[:2])
        for other, others in kinds[x + 1:]:
            found.setdefault(length + other, [same[0], others[0]])
    return found


class _Offers:
    """The totals that underfull bins can give, in one sorted array: bin times ``width`` plus total."""

    def __init__(self, totals: dict[int, dict[int, list[int]]], capacity: int):
        self.width = capacity + 2
        self.keys = np.concatenate([self._row(b, totals[b]) for b in sorted(totals)])

    def _row(self, b: int, totals: dict[int, list[int]]) -> np.ndarray:
        # The last entry is more than any piece, so every look-up ends within the bin.
        return b * self.width + np.array([*sorted(totals), self.width - 1])

    def replace(self, b: int, totals: dict[int, list[int]]) -> None:
        first, last = np.searchsorted(self.keys, [b * self.width, (b + 1) * self.width])
        self.keys = np.concatenate([self.keys[:first], self._row(b, totals), self.keys[last:]])

    def least(self, bins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The smallest total of each bin that is not below its bound."""
        return self.keys[np.searchsorted(self.keys, bins * self.width + bounds)] - bins * self.width


def swap_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """``bins`` after exchanges that fill some bins further and empty others.

    Every underfull bin in turn, the least filled first, gives one or two pieces to another, for
    nothing or for a smaller total of one or two pieces, as long as that makes the sum of squared
    fills grow; of all such exchanges it takes the one with the largest growth. The search ends when
    no bin has an exchange left, or at the fewest bins that can hold all pieces.
    """
    fewest, count = -(-int(lengths.sum()) // capacity), len(bins)
    bins, fill = [list(b) for b in bins], np.array([int(lengths[b].sum()) for b in bins])
    open_ = np.flatnonzero(fill < capacity)
    if count <= fewest or not len(open_):
        return bins
    totals = {b: _totals(bins[b], lengths) for b in open_.tolist()}
    offers, changed = _Offers(totals, capacity), True
    while changed and count > fewest:
        changed = False
        for source in open_[np.argsort(fill[open_], kind="stable")].tolist():
            while 0 < fill[source] < capacity and count > fewest:
                given = np.array([total for total in totals[source] if total])[:, None]
                # For a given total, a bin gains most if it returns the least that makes room for it.
                gain = given - offers.least(open_, np.maximum(given - (capacity - fill[open_]), 0))
                growth = np.where((gain > 0) & (open_ != source), gain * (fill[open_] + gain - fill[source]), 0)
                row, column = divmod(int(growth.argmax()), len(open_))
                if growth[row, column] <= 0:
                    break
                target, moved = int(open_[column]), int(gain[row, column])
                away = totals[source][int(given[row, 0])]
                back = totals[target][int(given[row, 0]) - moved]
                bins[source] = [i for i in bins[source] if i not in away] + back
                bins[target] = [i for i in bins[target] if i not in back] + away
                fill[source] -= moved
                fill[target] += moved
                for b in (source, target):
                    totals[b] = _totals(bins[b], lengths)
                    offers.replace(b, totals[b])
                open_ = open_[(fill[open_] > 0) & (fill[open_] < capacity)]
                count, changed = count - (not bins[source]), True
    return [b for b in bins if b]


def packed(piece_table: DataFrame, capacity: int = 2048, group: int = 8192) -> DataFrame:
    """``piece_table`` with ``sequence_id`` and ``offset``, the piece's place there.

    It has doc_id, piece and length (1 to ``capacity``), any more columns travel along; it is read
    twice, so pass a stored table. Groups have about ``group`` pieces.
    """
    groups = max(1, round(piece_table.count() / group))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for n, members in enumerate(swap_search(best_fit(lengths, capacity), lengths, capacity)):
            sequence[members] = n * groups + key[0]
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        return rows.drop(columns="pack_group").assign(sequence_id=sequence, offset=offset)

    dealt = piece_table.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).withColumn(
        "doc_id", F.col("doc_id").cast("string"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.drop("pack_group").schema)
    return (dealt.groupBy("pack_group").applyInPandas(pack, f"{columns}, sequence_id long, offset long")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Sequences for all of ``docs``: ``PIECES``, ``sequence_id`` and ``offset``. The tokenizer file
    defaults to the word-level one in the folder TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(materialize(pieces(docs, tokenizer, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(corpus_table(spark, folder, "documents"))

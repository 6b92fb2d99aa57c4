"""Spelling variants: frequent words that are one letter apart, grouped under their commonest form.

Neighbours are found by permuterm rotations. A word ``a x b`` is marked with an end sign and rotated until
the letter ``x`` comes last: ``b$a`` and ``x``. Words that differ by one replaced letter share such a
beginning ``b$a``, and a word without that letter has ``b$a`` itself as a rotation. So rotations are sorted
into groups by their beginnings, and each group names neighbours; it has at most one word for each letter of
the alphabet, however many words there are.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsledger.session import materialize

#: Runs of Latin letters, after A-Z are lower-cased.
LETTERS = "[a-zÀ-ÿ]"
#: Longer beginnings of rotations are told apart by digests of their two parts, so that a word takes
#: memory in proportion to its length.
LONGEST = 64
ROWS = 50_000
#: What a rotation's beginning is to a word: all of it, all but one letter of a row of equal letters, or all
#: but the first such letter (or a single one).
WHOLE, REPEATED, FIRST = 0, 1, 2


def word_counts(docs: DataFrame, shortest: int = 6) -> DataFrame:
    """(word, n): how often each run of at least ``shortest`` Latin letters occurs in the texts of ``docs``.

    Only A-Z are lower-cased. A NULL text has no words.
    """
    words = re.compile(f"{LETTERS}{{{shortest},}}").findall

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(words((text or "").encode().lower().decode()))
            if found:
                yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(word: str) -> Iterator[tuple[str, int]]:
    """Beginnings of the rotations of ``word`` with its end sign, each with what it is to the word."""
    size = len(word)
    heads, tails = _parts(word), _parts(word[::-1])
    for i in range(size + 1):
        yield _beginning(word, i, i, heads, tails), WHOLE
        if i < size:
            yield _beginning(word, i, i + 1, heads, tails), REPEATED if i and word[i - 1] == word[i] else FIRST


def _parts(word: str) -> list[str] | None:
    """Digests of all beginnings of a long word."""
    if len(word) < LONGEST:
        return None
    digest, found = hashlib.blake2b(digest_size=16), []
    for letter in word:
        found.append(digest.hexdigest())
        digest.update(letter.encode())
    return [*found, digest.hexdigest()]


def _beginning(word: str, end: int, start: int, heads: list[str] | None, tails: list[str] | None) -> str:
    """What comes from ``start`` on, the end sign, and what comes before ``end``."""
    if len(word) - start + end < LONGEST:
        return f"{word[start:]}${word[:end]}"
    return f"{tails[len(word) - start]}${heads[end]}"


def neighbours(words: DataFrame) -> DataFrame:
    """(word_id, near_id, near_n): all pairs of ``words`` (word_id, word, n; each word once) that differ by
    one inserted, deleted or replaced letter, both ways."""
    def rotate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word_id, word, n in zip(batch["word_id"], batch["word"], batch["n"]):
                for beginning, kind in rotations(word):
                    rows.append((beginning, word_id, n, kind))
                    if len(rows) == ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    columns = ["beginning", "word_id", "n", "kind"]
    rotated = words.select("word_id", "word", "n").mapInPandas(rotate, "beginning string, word_id long, n long, kind int")
    groups = (rotated.groupBy("beginning").agg(F.collect_list(F.struct("word_id", "n", "kind")).alias("words"))
              .where(F.size("words") > 1))
    pairs = groups.select("words", F.explode("words").alias("a")).select("a", F.explode("words").alias("b"))
    # Of a row of equal letters any can be the one too many; the first stands for all.
    replaced = (F.col("a.kind") != WHOLE) & (F.col("b.kind") != WHOLE) & (F.col("a.word_id") != F.col("b.word_id"))
    one_more = F.least("a.kind", "b.kind") + F.greatest("a.kind", "b.kind") * 10 == WHOLE + FIRST * 10
    return pairs.where(replaced | one_more).select("a.word_id", F.col("b.word_id").alias("near_id"),
                                                   F.col("b.n").alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word_id, root) for every word of ``forms`` (word_id, form): the end of its chain of forms.

    Each round doubles how far a word has come. A chain can't close, as every form is commoner.
    """
    reached = materialize(forms.select("word_id", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word_id").alias("root"), F.col("root").alias("next"))
        reached = materialize(reached.join(onward, "root", "left").select(
            "word_id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if reached.where("moved").isEmpty():
            return reached.select("word_id", "root")
        reached = reached.drop("moved")


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """The words of ``docs`` (column text) that occur ``least`` times or more, with their variants.

    A word's ``form`` is its commonest neighbour (of equals the first in code-point order) if that occurs at
    least ``times`` as often as the word, else NULL; ``root`` is the last of the forms that follow from the
    word, or the word itself. ``n`` counts the word, ``n_near`` its neighbours and ``form_n`` its form.
    No documents give no rows.
    """
    # Ids rise with the words, and stay as they are once stored.
    words = materialize(word_counts(docs, shortest).where(F.col("n") >= least).orderBy("word")
                        .withColumn("word_id", F.monotonically_increasing_id()), "words")
    best = F.max_by(F.struct("near_id", "near_n"), F.struct("near_n", -F.col("near_id")))
    near = materialize(neighbours(words).groupBy("word_id").agg(F.count("*").alias("n_near"), best.alias("best"))
                       .select("word_id", "n_near", "best.*"), "near-words")
    forms = (words.join(near, "word_id").where(F.col("near_n") >= times * F.col("n"))
             .select("word_id", F.col("near_id").alias("form"), F.col("near_n").alias("form_n")))
    named = forms.join(last_forms(forms), "word_id")
    for column in ("form", "root"):
        names = words.select(F.col("word_id").alias(column), F.col("word").alias(f"{column}_word"))
        named = named.join(names, column)
    return (words.join(near.select("word_id", "n_near"), "word_id", "left")
            .join(named.select("word_id", "form_word", "root_word", "form_n"), "word_id", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
